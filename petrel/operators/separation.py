"""Which classes a plane separates from all others, proved over whole tables.

A class with such a plane has no finite maximum-likelihood weights. Give every row the vector
``s * (1, features)``, with s = 1 in the class and -1 outside. A plane with the class strictly on one
side and the rest on the other exists exactly when the convex hull of these vectors leaves out the
origin. The search keeps a few rows on the driver, finds the point of their hull that is nearest to the
origin, and asks Spark for the rows that lie worst in that direction. It ends with a plane that no row
violates, or with a handful of rows whose hull holds the origin.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one pass over the data brings for each class at most.
WORST_ROWS = 32
#: Lengths below this, relative to the longest vector, count as zero.
ZERO = 1e-9


def nearest_to_origin(points: np.ndarray) -> np.ndarray:
    """The point of the points' convex hull nearest to the origin, by Wolfe's active-set method."""
    scale = (points ** 2).sum(axis=1).max()
    chosen = [int((points ** 2).sum(axis=1).argmin())]
    share = np.ones(1)
    while True:
        nearest = share @ points[chosen]
        ahead = points @ nearest
        best = int(ahead.argmin())
        if best in chosen or ahead[best] > nearest @ nearest - 1e-14 * scale:
            return nearest
        chosen.append(best)
        share = np.append(share, 0.0)
        while True:
            # The point nearest to the origin in the plane through the chosen points.
            own = points[chosen]
            n = len(chosen)
            system = np.ones((n + 1, n + 1))
            system[0, 0] = 0
            system[1:, 1:] = own @ own.T / scale
            aim = np.linalg.lstsq(system, np.eye(n + 1)[0], rcond=None)[0][1:]
            if (aim > 1e-12).all():
                share = aim
                break
            falling = aim <= 1e-12
            step = np.min(share[falling] / np.maximum(share[falling] - aim[falling], 1e-300))
            share = share + min(step, 1.0) * (aim - share)
            kept = share > 1e-12
            kept[np.argmax(share)] = True
            if kept.all():
                kept[np.flatnonzero(falling)[0]] = False
            chosen = [c for c, k in zip(chosen, kept) if k]
            share = share[kept] / share[kept].sum()


def separable_classes(rows: DataFrame, features: list[str], classes: list[float],
                      label: str = "label", max_passes: int = 200) -> dict[float, bool]:
    """For each class, whether a plane has all its rows strictly on one side and all others on the other.

    Rows with a null feature or label, or one that is not finite, are left out. Repeated rows change
    nothing. If a class has no rows, or all of them, any plane beside the data will do. Rows that only
    touch a plane, nearer than a billionth of their length, are not separated.
    """
    wanted = [F.col(f).cast("double").alias(f) for f in features]
    rows = rows.select(F.col(label).cast("double").alias("_label"), *wanted).dropna()
    for f in features:
        rows = rows.where(F.abs(f) < float("inf"))
    spans = rows.agg(F.count("*").alias("n"), *(F.max(F.abs(f)).alias(f) for f in features)).first()
    if not spans["n"]:
        return dict.fromkeys(classes, True)
    # Hulls keep or leave out the origin under any scaling, so columns are brought to one size.
    sizes = np.array([1.0, *(spans[f] or 1.0 for f in features)])
    rows = rows.distinct().persist()
    try:
        found: dict[float, bool] = {}
        held = {c: np.zeros((0, len(sizes))) for c in classes}
        planes = {c: np.eye(len(sizes))[0] for c in classes}
        for _ in range(max_passes):
            asked = [c for c in classes if c not in found]
            if not asked:
                return found
            worst = worst_rows(rows, features, {c: planes[c] / sizes for c in asked})
            for c in asked:
                new = worst[c] / sizes
                lengths = np.linalg.norm(planes[c]) * np.linalg.norm(new, axis=1)
                if (new @ planes[c] > ZERO * lengths).all():
                    found[c] = True
                    continue
                before = len(held[c])
                held[c] = np.unique(np.concatenate([held[c], new]), axis=0)
                planes[c] = nearest_to_origin(held[c])
                if np.linalg.norm(planes[c]) <= ZERO or len(held[c]) == before:
                    found[c] = False
        raise RuntimeError(f"no proof for classes {asked} after {max_passes} passes")
    finally:
        rows.unpersist()


def worst_rows(rows: DataFrame, features: list[str], planes: dict[float, np.ndarray]
               ) -> dict[float, np.ndarray]:
    """For each class the vectors that lie least in the direction of its plane, from one pass.

    The rows are dealt over ``WORST_ROWS`` parts by their hash, and each part names its worst one.
    """
    def side(c: float) -> Column:
        return F.when(F.col("_label") == c, 1.0).otherwise(-1.0)

    worst = []
    for k, (c, plane) in enumerate(planes.items()):
        place = side(c) * sum((F.lit(float(w)) * F.col(f) for w, f in zip(plane[1:], features)),
                              F.lit(float(plane[0])))
        worst.append(F.min_by(F.array(side(c), *(side(c) * F.col(f) for f in features)), place).alias(f"c{k}"))
    parts = rows.groupBy(F.pmod(F.xxhash64(*features), F.lit(WORST_ROWS))).agg(*worst).collect()
    return {c: np.array([r[f"c{k}"] for r in parts]) for k, c in enumerate(planes)}
