"""Descriptive statistics as single-pass aggregates.

Exact quartiles use ``percentile``, whose buffer holds one entry per distinct
value of a group. Survey measures are fixed-point (HAZ in hundredths, height
in millimetres, weight in grams), so that is bounded by the measure's
resolution, not by the row count. ``approx_grouped_quantiles`` covers
continuous measures with a sketch of stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallakit.operators.ranking import global_order

QUARTILES = (0.25, 0.5, 0.75)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def long_rows(df: DataFrame, items: Sequence[tuple[str, Column]], key: str = "column_name",
              value: str = "value") -> DataFrame:
    """Unpivot: one output row per (name, value) item of each input row."""
    arr = F.array(*[F.struct(F.lit(n).alias(key), v.alias(value)) for n, v in items])
    return df.select(F.inline(arr))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, linear quartiles and maximum per column."""
    aggs = []
    for c in columns:
        x = _c(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.percentile(x, list(QUARTILES)).alias("_q"), F.max(x).alias("max"),
        ).alias(f"_s{len(aggs)}"))
    one = df.agg(*aggs)
    rows = one.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(aggs))])).alias("s"))
    return rows.select(
        "s.column_name", "s.count", "s.mean", "s.std", "s.min",
        F.col("s._q")[0].alias("q1"), F.col("s._q")[1].alias("median"), F.col("s._q")[2].alias("q3"),
        "s.max",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, non-null count and null count, in one aggregate."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_c(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"), F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(cols)])
    out = one.select("_rows", F.inline(items))
    return out.select("position", "column_name", "data_type", "non_null",
                      (F.col("_rows") - F.col("non_null")).alias("nulls"))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency."""
    pairs = long_rows(df, [(c, _c(c).cast("string")) for c in columns])
    freq = pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b"))).alias("top"),
        F.max("n").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top", F.col("freq").cast("long"))


def value_counts(df: DataFrame, column: str, dropna: bool = True, normalize: bool = False,
                 top_k: int | None = None) -> DataFrame:
    """Frequencies in descending order (ties by value, null last) with optional share and top-k."""
    src = df.select(_c(column).alias("value"))
    if dropna:
        src = src.filter(F.col("value").isNotNull())
    freq = src.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_order(freq, [F.col("n").desc(), F.col("value").asc_nulls_last()], rank_col="rank")
    cols = [F.col("rank").cast("int").alias("rank"), "value", "n"]
    if normalize:
        total = src.count()
        cols.append((F.col("n") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"))
    out = ranked.select(*cols)
    return out.filter(F.col("rank") <= top_k) if top_k else out


def headline_metrics(df: DataFrame, label: str, haz: str, age: str) -> DataFrame:
    """Children, stunted cases, prevalence, mean score and age statistics in one row."""
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("children"),
        F.when(n > 0, F.sum(_c(label)).cast("long")).alias("stunted"),
        F.when(n > 0, F.sum(_c(label)) / n).alias("prevalence"),
        F.avg(_c(haz)).alias("mean_haz"), F.avg(_c(age)).alias("mean_age"),
        F.min(_c(age)).cast("double").alias("min_age"), F.max(_c(age)).cast("double").alias("max_age"),
    )


def prevalence_by_group(df: DataFrame, label: str, dimensions: Sequence[str]) -> DataFrame:
    """Cases, total, rate and percentage for each dimension's non-null groups, in one shuffle."""
    pairs = df.select(_c(label).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), _c(d).cast("string").alias("group_value")) for d in dimensions])))
    agg = pairs.filter(F.col("group_value").isNotNull()).groupBy("dimension", "group_value").agg(
        F.sum("_y").cast("long").alias("cases"), F.count(F.lit(1)).alias("total"))
    rate = F.col("cases") / F.col("total")
    return agg.select("dimension", "group_value", "cases", "total", rate.alias("rate"), (rate * 100).alias("pct"))


def _quartile_struct(x: Column) -> Column:
    return F.percentile(x, list(QUARTILES))


def distribution_summary(df: DataFrame, value: str, cutoff: float = -2.0) -> DataFrame:
    """Score distribution, outliers beyond 1.5 IQR and prevalence over two denominators."""
    x = _c(value)
    stats = df.agg(
        F.count(F.lit(1)).alias("n_children"), F.count(x).alias("n_measured"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
        _quartile_struct(x).alias("_q"), F.count_if(x < cutoff).alias("_below"))
    stats = stats.select("*", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    row = stats.select("q1", "iqr", "q3").first()
    if row["iqr"] is None:
        outliers = F.lit(0).cast("long")
    else:
        lo, hi = row["q1"] - 1.5 * row["iqr"], row["q3"] + 1.5 * row["iqr"]
        n_out = df.agg(F.count_if((x < F.lit(lo)) | (x > F.lit(hi)))).first()[0]
        outliers = F.lit(n_out).cast("long")
    out = stats.withColumn("outliers", outliers)
    return out.select(
        "n_children", "n_measured", "mean", "median", "std", "min", "max", "q1", "q3", "iqr", "outliers",
        F.when(F.col("n_children") > 0, 100 * F.col("_below") / F.col("n_children")).alias("prevalence_all"),
        F.when(F.col("n_measured") > 0, 100 * F.col("_below") / F.col("n_measured")).alias("prevalence_measured"),
    )


def group_fences(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per non-null group: mean, deviation, count and linear quartiles with 1.5 IQR fences."""
    x = _c(value)
    agg = df.filter(_c(group).isNotNull() & x.isNotNull()).groupBy(_c(group).alias(group)).agg(
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.count(x).alias("count"),
        _quartile_struct(x).alias("_q"))
    agg = agg.select(group, "mean", "std", "count", F.col("_q")[0].alias("q1"),
                     F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return agg.select("*", iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr).alias("_lo"),
                      (F.col("q3") + 1.5 * iqr).alias("_hi"))


def grouped_distribution(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: mean, median, deviation, count, quartiles, IQR and outliers against its own fences."""
    fences = group_fences(df, group, value)
    x = _c(value)
    rows = df.filter(_c(group).isNotNull() & x.isNotNull()).select(_c(group).alias(group), x.alias("_x"))
    outl = rows.join(F.broadcast(fences.select(group, "_lo", "_hi")), group).groupBy(group).agg(
        F.count_if((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi"))).alias("outliers"))
    return fences.join(outl, group).select(group, "mean", "median", "std", "count", "q1", "q3", "iqr", "outliers")


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, whiskers at the most extreme values inside the fences, and outlier counts."""
    fences = group_fences(df, group, value)
    x = _c(value)
    rows = df.filter(_c(group).isNotNull() & x.isNotNull()).select(_c(group).alias(group), x.alias("_x"))
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    w = rows.join(F.broadcast(fences.select(group, "_lo", "_hi")), group).groupBy(group).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return fences.join(w, group).select(group, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def order_by_categories(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Rows in the given category order; absent categories give null rows, unlisted ones drop."""
    spark = df.sparkSession
    listed = spark.createDataFrame([(i + 1, v) for i, v in enumerate(order)], f"ordinal int, `{group}` string")
    return F.broadcast(listed).join(df, group, "left").orderBy("ordinal")


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum; the last bin holds the maximum."""
    spark = df.sparkSession
    x = df.select(_c(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    mn, mx = x.agg(F.min("_x"), F.max("_x")).first()
    schema = "bin int, bin_lo double, bin_hi double, n bigint"
    if mn is None:
        return spark.createDataFrame([], schema)
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    w = (hi - lo) / bins
    near = F.floor((F.col("_x") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    # rounding may put a value on an edge into the neighbour of the bin that starts there
    near = near - (F.col("_x") < F.lit(lo) + (near - 1) * F.lit(w)).cast("int") + (F.col("_x") >= F.lit(lo) + near * F.lit(w)).cast("int")
    b = F.greatest(F.least(near, F.lit(bins)), F.lit(1))
    counts = x.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def kde_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a regular grid with bandwidth s * n^(-1/5).

    Values are first counted by distinct value; each distinct value then
    contributes to a fixed-length array of grid points, and the per-point
    sums are combined map-side.
    """
    x = df.select(_c(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    n, s, lo, hi = x.agg(F.count(F.lit(1)), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    if n < 2 or not s or s <= 0:
        return df.sparkSession.createDataFrame([], "point int, x double, density double")
    h = s * n ** -0.2
    step = (hi - lo) / (points - 1)
    distinct = x.groupBy("v").agg(F.count(F.lit(1)).alias("k"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = distinct.select(F.posexplode(F.transform(grid, lambda i: F.col("k") * F.exp(
        -F.pow((F.lit(lo) + i * F.lit(step) - F.col("v")) / F.lit(h), 2) / 2))).alias("p", "c"))
    agg = contrib.groupBy("p").agg(F.sum("c").alias("_sum"))
    return agg.select(
        (F.col("p") + 1).cast("int").alias("point"),
        (F.lit(lo) + F.col("p") * F.lit(step)).alias("x"),
        (F.col("_sum") / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], names: dict | None = None) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of columns, one aggregate."""
    names = names or {}
    aggs = {}
    for i, a in enumerate(columns):
        for b in columns[i:]:
            xa, xb = _c(a).cast("double"), _c(b).cast("double")
            aggs[(a, b)] = F.struct(
                F.regr_count(xa, xb).alias("n"), F.regr_sxx(xa, xb).alias("sxx"),
                F.regr_syy(xa, xb).alias("syy"), F.regr_sxy(xa, xb).alias("sxy"))
    keys = list(aggs)
    one = df.agg(*[v.alias(f"_p{i}") for i, v in enumerate(aggs.values())])
    items = []
    for a in columns:
        for b in columns:
            i = keys.index((a, b)) if (a, b) in aggs else keys.index((b, a))
            items.append(F.struct(F.lit(names.get(a, a)).alias("var_a"), F.lit(names.get(b, b)).alias("var_b"),
                                  F.col(f"_p{i}").alias("s")))
    rows = one.select(F.inline(F.array(*items)))
    s = F.col("s")
    ok = (s["n"] >= 2) & (s["sxx"] > 0) & (s["syy"] > 0)
    r = F.when(ok, s["sxy"] / F.sqrt(s["sxx"] * s["syy"]))
    r = F.when(F.col("var_a") == F.col("var_b"), F.when(ok, F.lit(1.0))).otherwise(r)
    # rounding may leave the range; least and greatest would turn an undefined r into a number
    within = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    # sums of doubles depend on the order of the rows in their last digits; reruns should agree
    return rows.select("var_a", "var_b", s["n"].cast("long").alias("n"), F.round(within, 12).alias("r"))


def ols_trend(df: DataFrame, y: str, predictors: Sequence[str]) -> DataFrame:
    """Least-squares line of ``y`` on each predictor: n, slope, intercept and r2."""
    yy = _c(y).cast("double")
    parts = []
    for x in predictors:
        xx = _c(x).cast("double")
        parts.append(F.struct(F.lit(x).alias("predictor"), F.regr_count(yy, xx).alias("n"),
                              F.regr_sxx(yy, xx).alias("sxx"), F.regr_syy(yy, xx).alias("syy"),
                              F.regr_sxy(yy, xx).alias("sxy"), F.regr_avgx(yy, xx).alias("mx"),
                              F.regr_avgy(yy, xx).alias("my")))
    rows = df.agg(F.array(*parts).alias("_a")).select(F.inline("_a"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    r2 = F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return rows.select("predictor", F.col("n").cast("long").alias("n"), slope.alias("slope"),
                       F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def approx_grouped_quantiles(df: DataFrame, group: str, measures: Sequence[str],
                             relative_error: float = 0.001) -> DataFrame:
    """Quartiles per (group, measure) from a mergeable sketch; n is exact.

    ``percentile_approx`` with accuracy 1/relative_error returns values whose
    rank is within relative_error * n of the exact rank, and its sketches
    combine map-side, so a hot group never gathers its rows in one task.
    """
    pairs = df.select(_c(group).alias(group), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), _c(m).cast("double").alias("_v")) for m in measures])))
    acc = int(round(1 / relative_error))
    agg = pairs.filter(F.col("_v").isNotNull()).groupBy(group, "measure").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", list(QUARTILES), acc).alias("_q"))
    return agg.select(group, "measure", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
