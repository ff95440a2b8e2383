"""Tiers learned from the data: the best split of product revenue totals into
three contiguous groups (one-dimensional 3-means, solved exactly).

Sort the distinct totals v_1 < ... < v_m (weight w_k = products with that
total). With prefix sums W, S, Q of w, w*v, w*v^2 the squared-deviation cost
of the run (a, b] is C(a, b) = (Q_b - Q_a) - (S_b - S_a)^2 / (W_b - W_a), and
the best split minimises C(0, i) + C(i, j) + C(j, m) over 1 <= i < j < m.
Equal totals are one point, so they always share a group.

For every middle-group end j let f(j) = min_i C(0, i) + C(i, j) and opt(j) its
smallest argmin; opt is non-decreasing in j (the cost satisfies the
quadrangle inequality). The search runs on Spark, with at most `block_rows`
points in a block:

1. Prefix sums over the distinct totals: a range partitioning, a window
   within each range, and per-range offsets (one row per range).
2. opt(j) at the first and last j, by a scan of the points. Between two such
   boundaries, opt lies between their two optima. While a block between two
   boundaries and its search range hold too many points together, the j in its
   middle becomes a boundary too. All blocks are halved in one scan, and their
   search ranges only share end points, so a scan looks at each point about once.
3. Each block is solved in one task (applyInPandas) by divide and conquer
   over its own search range.
4. The best (i, j) is a global minimum; products are then tiered by the
   two cut values.

Only boundary lists and per-range sums, whose length is bounded by the
number of points divided by `block_rows`, pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.tiers import HIGH, LOW, MEDIUM
from ledgerlight.session import run_folder, ship_package

POINT_COLS = ["k", "W", "S", "Q"]


def _cost(Wa, Sa, Qa, Wb, Sb, Qb):
    """C(a, b) for numpy arrays or scalars; 0 for an empty run."""
    import numpy as np
    dw = Wb - Wa
    ds = Sb - Sa
    with np.errstate(divide="ignore", invalid="ignore"):
        c = (Qb - Qa) - np.where(dw > 0, ds * ds / np.where(dw > 0, dw, 1), 0.0)
    return c


def _prefix_points(distinct: DataFrame, rows_per_range: int, work: str):
    """(k, v, W, S, Q) for the distinct totals in ascending order, k = 1..m,
    with values centred on their weighted mean for numerical stability.
    Written to `work` so later passes read fixed data."""
    spark = distinct.sparkSession
    stats = distinct.agg(F.count(F.lit(1)).alias("m"), F.sum("w").alias("n"),
                         F.sum(F.col("w") * F.col("v")).alias("sv")).first()
    m = stats["m"]
    if m == 0:
        return None, 0, None
    mean = stats["sv"] / stats["n"]
    ranges = max(1, math.ceil(m / rows_per_range))
    # range bounds come from a sample, so fix the assignment by writing it
    ranged = (distinct.repartitionByRange(ranges, "v")
              .select("v", "w", F.spark_partition_id().alias("_r")))
    ranged.write.mode("overwrite").parquet(f"{work}/ranged")
    ranged = spark.read.parquet(f"{work}/ranged")
    c = F.col("v") - F.lit(mean)
    ranged = ranged.select("_r", "v", "w", (F.col("w") * c).alias("sw"),
                           (F.col("w") * c * c).alias("qw"))
    per_range = (ranged.groupBy("_r")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"),
                      F.sum("sw").alias("s"), F.sum("qw").alias("q"))
                 .orderBy("_r").collect())
    offsets, acc = [], [0, 0, 0.0, 0.0]
    for row in per_range:
        offsets.append((row["_r"], acc[0], float(acc[1]), acc[2], acc[3]))
        acc = [acc[0] + row["n"], acc[1] + row["w"], acc[2] + row["s"], acc[3] + row["q"]]
    off = spark.createDataFrame(offsets, "_r int, k0 long, w0 double, s0 double, q0 double")
    win = Window.partitionBy("_r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    points = (ranged.join(off, "_r")
              .select((F.row_number().over(Window.partitionBy("_r").orderBy("v")) + F.col("k0"))
                      .alias("k"), "v",
                      (F.sum("w").over(win) + F.col("w0")).alias("W"),
                      (F.sum("sw").over(win) + F.col("s0")).alias("S"),
                      (F.sum("qw").over(win) + F.col("q0")).alias("Q")))
    points.write.mode("overwrite").parquet(f"{work}/points")
    return spark.read.parquet(f"{work}/points"), m, (float(acc[1]), acc[2], acc[3])


def _scan(points: DataFrame, bounds: list) -> dict:
    """opt and f at each boundary: bounds are (j, ilo, ihi, Wj, Sj, Qj), in order of j,
    so that ilo and ihi ascend too. A task only looks at boundaries whose range
    meets its points; a global min per boundary (smallest k on ties) follows."""
    import numpy as np
    import pandas as pd
    barr = np.array([b[:3] for b in bounds], dtype="int64")
    bval = np.array([b[3:] for b in bounds], dtype="float64")

    def run(batches):
        for pdf in batches:
            pdf = pdf.sort_values("k")
            k, W, S, Q = (pdf[c].to_numpy() for c in POINT_COLS)
            out = []
            if len(k):
                first = np.searchsorted(barr[:, 2], k[0], "left")
                end = np.searchsorted(barr[:, 1], k[-1], "right")
                for (j, lo, hi), at_j in zip(barr[first:end], bval[first:end]):
                    sel = slice(np.searchsorted(k, lo, "left"), np.searchsorted(k, min(hi, j - 1), "right"))
                    if sel.start >= sel.stop:
                        continue
                    g = (_cost(0.0, 0.0, 0.0, W[sel], S[sel], Q[sel])
                         + _cost(W[sel], S[sel], Q[sel], *at_j))
                    best = int(np.argmin(g))
                    out.append((int(j), float(g[best]), int(k[sel][best])))
            yield pd.DataFrame(out, columns=["j", "g", "i"])

    found = (points.mapInPandas(run, "j long, g double, i long")
             .groupBy("j").agg(F.min(F.struct("g", "i")).alias("b")).collect())
    return {r["j"]: (r["b"]["g"], r["b"]["i"]) for r in found}


def _values_at(points: DataFrame, ks) -> dict:
    """(W, S, Q) of the points numbered `ks`."""
    return {r["k"]: (r["W"], r["S"], r["Q"]) for r in points.where(F.col("k").isin(list(ks))).collect()}


def find_blocks(points: DataFrame, m: int, block_rows: int):
    """(opt, blocks): f and opt at the boundaries, and the blocks between them as
    (block, ja, jb, ia, ib), with at most `block_rows` positions and search points each."""
    opt: dict = {}
    ask = [(j, 1, j - 1) for j in sorted({2, m - 1})]
    while ask:
        vals = _values_at(points, [j for j, _, _ in ask])
        opt.update(_scan(points, [(j, lo, hi, *vals[j]) for j, lo, hi in ask]))
        ask, blocks = [], []
        js = sorted(opt)
        for a, b in zip(js, js[1:]):
            ja, jb, ia, ib = a + 1, b - 1, opt[a][1], opt[b][1]
            if ja > jb:
                continue
            if (jb - ja + 1) + (ib - ia + 1) > block_rows:
                ask.append(((ja + jb) // 2, ia, ib))
            else:
                blocks.append((len(blocks), ja, jb, ia, ib))
    return opt, blocks


def _solve_blocks(points: DataFrame, blocks: list, totals, block_rows: int) -> DataFrame:
    """f(j) + C(j, m) and opt(j) for the interior positions of every block.

    Points meet their blocks by an equality join on runs of `block_rows` points, of
    which a block touches four at most."""
    import numpy as np
    import pandas as pd
    Wm, Sm, Qm = totals

    def runs(low, high):
        return F.sequence(F.floor(F.col(low) / block_rows), F.floor(F.col(high) / block_rows))
    bdf = (points.sparkSession.createDataFrame(blocks, "block long, ja long, jb long, ia long, ib long")
           .withColumn("run", F.explode(F.array_union(runs("ja", "jb"), runs("ia", "ib")))))
    rows = (points.withColumn("run", F.floor(F.col("k") / block_rows)).join(bdf, "run")
            .where(F.col("k").between(F.col("ja"), F.col("jb")) | F.col("k").between(F.col("ia"), F.col("ib")))
            .select("block", "ja", "jb", "ia", "ib", *POINT_COLS))

    def solve(pdf):
        pdf = pdf.sort_values("k")
        ja, jb, ia, ib = (int(pdf[c].iloc[0]) for c in ("ja", "jb", "ia", "ib"))
        idx = {int(k): n for n, k in enumerate(pdf["k"])}
        W, S, Q = pdf["W"].to_numpy(), pdf["S"].to_numpy(), pdf["Q"].to_numpy()
        ks = pdf["k"].to_numpy()
        res = {}
        stack = [(ja, jb, ia, ib)]
        while stack:
            jl, jr, il, ir = stack.pop()
            if jl > jr:
                continue
            mid = (jl + jr) // 2
            hi = min(ir, mid - 1)
            lo_n, hi_n = idx[il], idx[hi]
            sel = slice(lo_n, hi_n + 1)
            jn = idx[mid]
            g = (_cost(0.0, 0.0, 0.0, W[sel], S[sel], Q[sel])
                 + _cost(W[sel], S[sel], Q[sel], W[jn], S[jn], Q[jn]))
            best = int(np.argmin(g))
            opt = int(ks[sel][best])
            res[mid] = (float(g[best]) + float(_cost(W[jn], S[jn], Q[jn], Wm, Sm, Qm)), opt)
            stack.append((jl, mid - 1, il, opt))
            stack.append((mid + 1, jr, opt, ir))
        return pd.DataFrame([(j, t, o) for j, (t, o) in res.items()], columns=["j", "t", "i"])

    return rows.groupBy("block").applyInPandas(solve, "j long, t double, i long")


def best_three_split(totals: DataFrame, value: str = "total_revenue",
                     block_rows: int = 200_000, work_dir: str | None = None):
    """The two cut values (low_cut, high_cut) of the best three-group split:
    Low holds totals <= low_cut, Medium totals <= high_cut, High the rest.
    For fewer than three distinct totals, the distinct totals from the top
    get High, Medium and Low in turn."""
    spark = totals.sparkSession
    ship_package(spark)
    distinct = (totals.where(F.col(value).isNotNull())
                .groupBy(F.col(value).cast("double").alias("v"))
                .agg(F.count(F.lit(1)).alias("w")))
    work = work_dir or run_folder(spark, "learned_tiers")
    points, m, totals_m = _prefix_points(distinct, block_rows, work)
    if m < 3:
        vals = sorted(r["v"] for r in distinct.collect())
        return vals, m

    opt, blocks = find_blocks(points, m, block_rows)
    at = _values_at(points, opt)
    # candidates are (total cost, i, j); ties go to the smallest i, then j
    best = min((f + float(_cost(*at[j], *totals_m)), i, j) for j, (f, i) in opt.items())
    if blocks:
        solved = _solve_blocks(points, blocks, totals_m, block_rows)
        row = solved.agg(F.min(F.struct("t", "i", "j")).alias("b")).first()["b"]
        best = min(best, (row["t"], row["i"], row["j"]))
    cut_rows = points.where(F.col("k").isin([best[1], best[2]])).collect()
    vmap = {r["k"]: r["v"] for r in cut_rows}
    return [vmap[best[1]], vmap[best[2]]], m


def learned_revenue_tiers(stats: DataFrame, metric: str = "total_revenue",
                          block_rows: int = 200_000, work_dir: str | None = None) -> DataFrame:
    """product, metric and category from the best three-group split of the
    non-null totals; null totals are Low.

    The (product, metric) pairs are written once to the work folder, so the
    upstream aggregation runs once although the search reads them several
    times."""
    spark = stats.sparkSession
    work = work_dir or run_folder(spark, "learned_tiers")
    stats.select("product", metric).write.mode("overwrite").parquet(f"{work}/totals")
    stats = spark.read.parquet(f"{work}/totals")
    cuts, m = best_three_split(stats, metric, block_rows, work)
    v = F.col(metric).cast("double")
    if m >= 3:
        low_cut, high_cut = cuts
        cat = (F.when(v.isNull() | (v <= F.lit(low_cut)), F.lit(LOW))
               .when(v <= F.lit(high_cut), F.lit(MEDIUM)).otherwise(F.lit(HIGH)))
    else:
        cat = F.lit(LOW)
        for name, val in zip([HIGH, MEDIUM], sorted(cuts, reverse=True)):
            cat = F.when(v == F.lit(val), F.lit(name)).otherwise(cat)
    return stats.select("product", metric, cat.alias("category"))
