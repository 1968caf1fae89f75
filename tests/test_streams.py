"""Streams stopped part-way and restarted give the same final tables as one batch run."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from petrel.plans import lines, posts
from petrel.streaming import jobs


def split_table(src_dir, dst_dir, name, parts):
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def staged(tmp_path, tiny_dir, name, parts=4):
    """The table split into ``parts`` files; the first half is visible at first."""
    full = tmp_path / "full"
    live = tmp_path / "live"
    folder = split_table(tiny_dir, str(full), name, parts)
    os.makedirs(live / f"{name}.parquet")
    files = sorted(os.listdir(folder))
    for f in files[: parts // 2]:
        shutil.copy(os.path.join(folder, f), live / f"{name}.parquet" / f)

    def release_rest():
        for f in files[parts // 2:]:
            shutil.copy(os.path.join(folder, f), live / f"{name}.parquet" / f)

    for other in ("model_weights",):
        shutil.copy(os.path.join(tiny_dir, f"{other}.parquet"), live / f"{other}.parquet")
    return str(live), release_rest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_label_counts_survive_restart(spark, tiny_dir, tmp_path, scratch):
    live, release = staged(tmp_path, tiny_dir, "posts")
    jobs.label_counts_stream(spark, live, scratch, max_files_per_trigger=1)
    release()
    got = jobs.label_counts_stream(spark, live, scratch, max_files_per_trigger=1)
    df = posts.posts(spark, tiny_dir)
    want = df.groupBy(posts.source_key(F.col("source")).alias("source"), "label").agg(
        F.count(F.lit(1)).alias("n"))
    assert rows(got) == rows(want)


def test_measure_ingest_is_exactly_once(spark, tiny_dir, tmp_path, scratch):
    live, release = staged(tmp_path, tiny_dir, "raw_lines")
    jobs.measure_ingest_stream(spark, live, scratch, max_files_per_trigger=1)
    release()
    got = jobs.measure_ingest_stream(spark, live, scratch, max_files_per_trigger=1)
    assert rows(got) == rows(lines.measure_file_ingest(spark, tiny_dir))


def test_post_scoring_is_exactly_once(spark, tiny_dir, tmp_path, scratch):
    live, release = staged(tmp_path, tiny_dir, "posts")
    first = jobs.post_scoring_stream(spark, live, scratch, max_files_per_trigger=1).count()
    release()
    got = jobs.post_scoring_stream(spark, live, scratch, max_files_per_trigger=1)
    n = posts.posts(spark, tiny_dir).where(F.col("text").isNotNull()).count()
    assert 0 < first < n and got.count() == n


def test_auc_follows_arriving_scores(spark, tiny_dir, tmp_path, scratch):
    from petrel.plans.scored import post_roc_auc

    live, release = staged(tmp_path, tiny_dir, "scored_posts")
    jobs.post_auc_stream(spark, live, scratch, max_files_per_trigger=1)
    release()
    got = {r.run_id: r for r in jobs.post_auc_stream(spark, live, scratch, max_files_per_trigger=1).collect()}
    want = {r.run_id: r for r in post_roc_auc(spark, tiny_dir).collect()}
    assert got.keys() == want.keys()
    for run, r in want.items():
        assert (got[run].n_pos, got[run].n_neg) == (r.n_pos, r.n_neg) and abs(got[run].auc - r.auc) < 0.005


def test_auc_of_crowded_and_unusable_scores(spark, tmp_path):
    nan = float("nan")
    rows = [("a", 1.0, 1e-9), ("a", 0.0, 1e-10), ("a", 1.0, 1.0), ("a", 0.0, 1 - 1e-9), ("a", 0.0, 0.0), ("a", 3.0, 0.5),
            ("b", 1.0, None), ("b", None, 0.5), ("b", 0.0, nan), ("c", 1.0, 0.5)]
    spark.createDataFrame(rows, "run_id string, label double, probability double").write.parquet(
        f"{tmp_path}/scored_posts.parquet")
    got = {tuple(r) for r in jobs.post_auc_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert got == {("a", 2, 3, 5 / 6), ("b", 0, 0, None), ("c", 1, 0, None)}


def test_post_ingest_stream_matches_batch(spark, tiny_dir, scratch):
    from petrel.plans import post_files

    got = jobs.post_ingest_stream(spark, tiny_dir, scratch)
    assert rows(got) == rows(post_files.post_file_ingest(spark, tiny_dir))


def test_post_ingest_finds_folders_by_file_names_alone(spark, tiny_dir, scratch, monkeypatch):
    """Which folders of kept lines a micro-batch reads comes from its short list of file names."""
    frame, read = type(spark.range(0)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: read.extend(df.inputFiles()) or collect(df))
    jobs.post_ingest_stream(spark, tiny_dir, scratch)
    assert read and all("/files/batch=" in path for path in read)


def test_post_ingest_restarts_between_deliveries(spark, tiny_dir, tmp_path, scratch):
    """Each input file of the line table holds whole deliveries; the stream stops after the
    first file and resumes with the second."""
    import pyarrow.compute as pc

    from petrel.plans import post_files

    table = pq.read_table(os.path.join(tiny_dir, "raw_lines.parquet"))
    names = sorted(set(table.column("file_name").to_pylist()))
    halves = [names[: len(names) // 2], names[len(names) // 2:]]
    folder = tmp_path / "live" / "raw_lines.parquet"
    os.makedirs(folder)
    live = str(tmp_path / "live")
    for i, part in enumerate(halves):
        rows = table.filter(pc.is_in(table.column("file_name"), value_set=pa.array(part)))
        if i == 0:
            pq.write_table(rows, folder / "part-000.parquet")
            jobs.post_ingest_stream(spark, live, scratch, max_files_per_trigger=1)
        else:
            pq.write_table(rows, folder / "part-001.parquet")
    got = jobs.post_ingest_stream(spark, live, scratch, max_files_per_trigger=1)
    assert rows_sorted(got) == rows_sorted(post_files.post_file_ingest(spark, tiny_dir))


def rows_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_post_ingest_handles_deliveries_split_across_batches(spark, tiny_dir, tmp_path, scratch):
    """The line table's input files cut through deliveries; records spanning the cut are read
    once the rest of their lines arrive."""
    from petrel.plans import post_files

    live, release = staged(tmp_path, tiny_dir, "raw_lines", parts=6)
    jobs.post_ingest_stream(spark, live, scratch, max_files_per_trigger=1)
    release()
    got = jobs.post_ingest_stream(spark, live, scratch, max_files_per_trigger=1)
    assert rows_sorted(got) == rows_sorted(post_files.post_file_ingest(spark, tiny_dir))
    rejects = jobs.post_ingest_quarantine(spark, scratch)
    assert rows_sorted(rejects) == rows_sorted(post_files.post_csv_rejects(spark, tiny_dir))


def test_post_ingest_without_post_files(spark, tmp_path):
    # Made-up measurement line; the table holds no post files.
    spark.createDataFrame([("landing/measures/a.csv", 0, "1.0,2.0,3.0,4.0,Aster-minor")],
                          "file_name string, line_no long, line string").write.parquet(
        f"{tmp_path}/raw_lines.parquet")
    out = str(tmp_path / "out")
    assert jobs.post_ingest_stream(spark, str(tmp_path), out).count() == 0
    assert jobs.post_ingest_quarantine(spark, out).count() == 0
