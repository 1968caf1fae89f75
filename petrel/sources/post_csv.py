"""Post CSV files (``id,label,source,text`` with one header per file) parsed from their lines.

A quoted field may span lines, so where a record starts depends on every earlier line of its
file. That dependency is a prefix scan of a two-state machine (outside or inside a quoted field at
the line break), and it is computed in parallel:

1. Each line is classified by two regular expressions: the state after the line when it starts
   outside a quoted field, and when it starts inside one. A line is therefore one of four
   transition functions: keep, flip, always-outside, always-inside.
2. Lines are grouped into chunks of consecutive line numbers. Inside a chunk, a window over the
   chunk composes the transitions (the last "always" line and the number of flips after it). It
   gives every line its state and the first line of its record, once for a chunk that starts
   outside a quoted field and once for one that starts inside.
3. The chunk results, a few rows per file, are composed the same way by a window over the file,
   giving the state at the start of every chunk and the record that reaches into it. Joined back
   to the lines, they tell which of the two readings holds.

No task ever holds a whole file, so one huge delivery parallelises like many small ones.
Single-line records (nearly all) are parsed where they are; only lines of closed multi-line
records are grouped, one group per record. A record left open at the end of its file is
reported from its first line without gathering its lines.

CSV rules: comma separator; a field that starts with ``"`` is quoted, ``""`` inside it is a
quote, and it may hold commas and line breaks (joined with a line feed); elsewhere ``"`` is a
literal character. Empty lines between records are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrel.sources.lines import POST_PREFIX, lines_under, strip_line_end

CHUNK_LINES = 8192

# One field from a field start: a closed quoted field (possibly followed by stray characters up
# to the next comma), an unquoted field, or an empty field. Possessive quantifiers make the
# left-to-right reading unique and keep matching linear.
_QUOTED = '"(?:[^"]|"")*+"[^,]*+'
_FIELD = f'(?:{_QUOTED}|[^",][^,]*+|)'
# The line ends outside a quoted field when it starts outside one.
_OUT_TO_OUT = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# The line ends outside a quoted field when it starts inside one.
_IN_TO_OUT = f'^(?:[^"]|"")*+"[^,]*+(?:,{_FIELD})*+\\z'
# Fields of a complete record, each with the comma before it (one is prepended to the record).
_FIELD_WITH_COMMA = f',({_QUOTED}|[^,]*+)'

def _odd(c: Column) -> Column:
    return (c % 2) == 1


def _xor(a: Column, b: Column) -> Column:
    return a != b


def post_file_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines of post files after the header, with one trailing CR removed."""
    df = lines_under(raw_lines, POST_PREFIX).where(F.col("line_no") > 0)
    return df.select("file_name", "line_no", strip_line_end(F.col("line")).alias("line"))


def _chunk_windows(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Each line's two transitions and their running composition inside its chunk, with
    ``_enter`` (whether the line starts inside a quoted field) and ``_rec`` (the latest first line
    of a record in the chunk) for a chunk that starts outside (``_out``) or inside (``_in``) one."""
    df = lines.select(
        "*",
        (~F.col("line").rlike(_OUT_TO_OUT)).alias("_a"),
        (~F.col("line").rlike(_IN_TO_OUT)).alias("_b"),
        F.floor(F.col("line_no") / chunk_lines).alias("_chunk"),
    )
    is_const = F.col("_a") == F.col("_b")
    is_flip = F.col("_a") & ~F.col("_b")
    w = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    incl = w.rowsBetween(Window.unboundedPreceding, 0)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_flip", is_flip.cast("int")).withColumn("_cf", F.sum("_flip").over(incl))
    const_mark = F.when(is_const, F.struct(F.col("_a").alias("v"), F.col("_cf").alias("cf")))
    df = (df.withColumn("_lc", F.last(const_mark, ignorenulls=True).over(incl))
          .withColumn("_lcx", F.last(const_mark, ignorenulls=True).over(excl)))
    cf_excl = F.col("_cf") - F.col("_flip")
    after_const = _xor(F.col("_lcx.v"), _odd(cf_excl - F.col("_lcx.cf")))
    df = df.withColumns({
        "_enter_out": F.when(F.col("_lcx").isNotNull(), after_const).otherwise(_odd(cf_excl)),
        "_enter_in": F.when(F.col("_lcx").isNotNull(), after_const).otherwise(~_odd(cf_excl))})
    return df.withColumns({
        f"_rec_{x}": F.max(F.when(_is_start(F.col(f"_enter_{x}")), F.col("line_no"))).over(incl)
        for x in ("out", "in")}).drop("_flip", "_lcx")


def _is_start(enter_in: Column) -> Column:
    return ~enter_in & (F.col("line") != "")


def _chunk_starts(df: DataFrame) -> DataFrame:
    """One row per chunk of ``_chunk_windows``: ``_inside``, whether it starts inside a quoted
    field, ``_prev``, the latest first line of a record before it, and ``_open``, the first line
    of the record that is still open at the end of the file, if any."""
    ends = df.groupBy("file_name", "_chunk").agg(F.max_by(F.struct(
        "_lc", "_cf", "_a", "_b", "_enter_out", "_enter_in", "_rec_out", "_rec_in"), "line_no").alias("_end"))
    # Composition of each chunk: either a constant (some always-line) or a flip parity.
    has_const = F.col("_end._lc").isNotNull()
    const_val = _xor(F.col("_end._lc.v"), _odd(F.col("_end._cf") - F.col("_end._lc.cf")))
    ends = ends.select("file_name", "_chunk", "_end", has_const.alias("_k"), const_val.alias("_x"),
                       F.when(has_const, 0).otherwise(F.col("_end._cf") % 2).alias("_p"))
    wf = Window.partitionBy("file_name").orderBy("_chunk")
    before = wf.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_s", F.sum("_p").over(wf.rowsBetween(Window.unboundedPreceding, 0)))
    prev_const = F.last(F.when(F.col("_k"), F.struct(F.col("_x").alias("v"),
                                                     F.col("_s").alias("s"))),
                        ignorenulls=True).over(before)
    ends = ends.withColumn("_pc", prev_const).withColumn("_sprev", F.col("_s") - F.col("_p"))
    inside = F.when(F.col("_pc").isNotNull(),
                    _xor(F.col("_pc.v"), _odd(F.col("_sprev") - F.col("_pc.s")))
                    ).otherwise(_odd(F.col("_sprev")))
    ends = ends.select("file_name", "_chunk", "_end.*", inside.alias("_inside"))
    ends = ends.withColumn("_rec", _by_start("_rec"))
    ends = ends.withColumn("_prev", F.max("_rec").over(before))
    still_open = F.when(_exit_in(_by_start("_enter")), F.coalesce("_rec", "_prev"))
    whole = wf.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ends.select("file_name", "_chunk", "_inside", "_prev",
                       F.last(still_open).over(whole).alias("_open"))


def _by_start(name: str) -> Column:
    """Of the two readings of a line, the one that holds for the start of its chunk."""
    return F.when(F.col("_inside"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))


def _exit_in(enter_in: Column) -> Column:
    return F.when(enter_in, F.col("_b")).otherwise(F.col("_a"))


def _split_record(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_WITH_COMMA), 1)


def _field_value(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.regexp_extract(field, '^"((?:[^"]|"")*+)"', 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _field_has_stray(field: Column) -> Column:
    stray = F.regexp_extract(field, '^"(?:[^"]|"")*+"([^,]*+)', 1)
    return field.startswith('"') & (F.length(stray) > 0)


def parse_records(raw_lines: DataFrame, chunk_lines: int = CHUNK_LINES,
                  cached: list | None = None) -> DataFrame:
    """Every non-empty record of the post files: ``file_name``, ``line_no`` of its first line,
    the typed fields ``id``, ``label``, ``source``, ``text`` and ``reason`` (null when valid).

    The windowed lines and the few rows of chunk starts each feed several branches and are kept
    (memory and disk; a lost block is recomputed from lineage). Pass a list as ``cached`` to
    receive the kept frames and ``unpersist`` them once the result has been written.
    """
    # The lines are shuffled, sorted and windowed once; all that follows reads the kept result.
    windows = _chunk_windows(post_file_lines(raw_lines), chunk_lines).persist()
    starts = _chunk_starts(windows).persist()
    if cached is not None:
        cached.extend([windows, starts])
    # Filled here by one job; the branches below would otherwise start to fill them side by side.
    starts.count()

    states = windows.join(starts, ["file_name", "_chunk"]).withColumn("enter_in", _by_start("_enter"))
    states = states.select(
        "file_name", "line_no", "line", "enter_in", _exit_in(F.col("enter_in")).alias("exit_in"),
        _is_start(F.col("enter_in")).alias("is_start"),
        F.coalesce(_by_start("_rec"), "_prev").alias("rec"), "_open")

    single = states.where(F.col("is_start") & ~F.col("exit_in")).select(
        "file_name", F.col("line_no").alias("rec"), F.col("line").alias("record"))
    multi_lines = states.where((F.col("is_start") & F.col("exit_in")) | F.col("enter_in"))
    multi_lines = multi_lines.where(F.col("rec").isNotNull() & ~F.col("rec").eqNullSafe(F.col("_open")))
    multi = multi_lines.groupBy("file_name", "rec").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    multi = multi.select("file_name", "rec",
                         F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
                         .alias("record"))
    records = single.unionByName(multi)

    fields = _split_record(F.col("record"))
    records = records.select("file_name", "rec", fields.alias("_f"))
    stray = F.exists("_f", _field_has_stray)
    values = F.transform("_f", _field_value)
    records = records.select("file_name", "rec", stray.alias("_stray"), values.alias("_v"))
    id_text = F.get(F.col("_v"), 0)
    label_text = F.get(F.col("_v"), 1)
    text = F.get(F.col("_v"), 3)
    id_value = F.when(id_text.rlike("^[+-]?[0-9]+\\z"), id_text.try_cast("bigint"))
    reason = (F.when(F.col("_stray"), F.lit("bad_quote"))
              .when(F.size("_v") != 4, F.lit("field_count"))
              .when(id_value.isNull(), F.lit("bad_id"))
              .when(~label_text.isin("0", "1"), F.lit("bad_label"))
              .when(text == "", F.lit("empty_text")))
    parsed = records.select(
        "file_name", F.col("rec").alias("line_no"),
        F.when(F.size("_v") == 4, id_value).alias("id"),
        F.when(label_text.isin("0", "1"), label_text.cast("double")).alias("label"),
        F.when(F.size("_v") == 4, F.nullif(F.get(F.col("_v"), 2), F.lit(""))).alias("source"),
        F.when(F.size("_v") == 4, text).alias("text"),
        reason.alias("reason"))
    open_records = starts.where(F.col("_open").isNotNull()).select("file_name", "_open").distinct().select(
        "file_name", F.col("_open").alias("line_no"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("double").alias("label"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("text"), F.lit("unclosed_quote").alias("reason"))
    return parsed.unionByName(open_records)


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "id", "label", "source", "text")


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
