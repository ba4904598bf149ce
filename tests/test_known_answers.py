"""Statistics and geography on small tables whose answers can be worked out by hand."""

import math

import pytest

from tallakit.operators import stats


@pytest.fixture(scope="module")
def scores(spark):
    """Group a: 1 to 8 and an outlier at 100; group b: one value; a group of nulls and a row without a group."""
    rows = [("a", float(v), v % 2) for v in range(1, 9)] + [("a", 100.0, 1), ("b", 5.0, 0), ("c", None, 1), (None, 7.0, 1)]
    return spark.createDataFrame(rows, "g string, x double, y int")


@pytest.fixture(scope="module")
def nothing(scores):
    return scores.limit(0)


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_describe_numeric(scores, nothing):
    found = stats.describe_numeric(scores.where("g = 'a' AND x < 50"), ["x"]).first()
    assert (found["count"], found["mean"], found["min"], found["q1"], found["median"], found["q3"], found["max"]) == (8, 4.5, 1, 2.75, 4.5, 6.25, 8)
    assert found["std"] == pytest.approx(math.sqrt(6))
    empty = stats.describe_numeric(nothing, ["x"]).first()
    assert empty["count"] == 0 and empty["mean"] is None


def test_profiles_of_text_and_nulls(scores, nothing):
    assert [tuple(r) for r in stats.null_profile(scores).orderBy("position").collect()] == [
        (1, "g", "string", 11, 1), (2, "x", "double", 11, 1), (3, "y", "int", 12, 0)]
    assert tuple(stats.describe_text(scores, ["g"]).first()) == ("g", 11, 3, "a", 9)
    assert tuple(stats.describe_text(nothing, ["g"]).first()) == ("g", 0, 0, None, None)


def test_value_counts_with_ties_and_nulls(scores):
    whole = [tuple(r) for r in stats.value_counts(scores, "g", dropna=False, normalize=True).orderBy("rank").collect()]
    assert whole == [(1, "a", 9, 0.75), (2, "b", 1, 1 / 12), (3, "c", 1, 1 / 12), (4, None, 1, 1 / 12)]
    assert [r["value"] for r in stats.value_counts(scores, "g", top_k=2).orderBy("rank").collect()] == ["a", "b"]


def test_prevalence(scores, nothing):
    assert by(stats.prevalence_by_group(scores, "y", ["g"]), "group_value")["a"] == {
        "dimension": "g", "group_value": "a", "cases": 5, "total": 9, "rate": 5 / 9, "pct": 5 / 9 * 100}
    one = stats.headline_metrics(scores, "y", "x", "x").first()
    assert (one.children, one.stunted, one.min_age, one.max_age) == (12, 7, 1.0, 100.0)
    assert tuple(stats.headline_metrics(nothing, "y", "x", "x").first()) == (0, None, None, None, None, None, None)


def test_groups_use_their_own_fences(scores):
    # a: quartiles 3, 5 and 7, so values from -3 to 13 are inside
    spread = by(stats.grouped_distribution(scores, "g", "x"), "g")
    assert set(spread) == {"a", "b"}
    assert [spread["a"][k] for k in ("count", "q1", "median", "q3", "iqr", "outliers")] == [9, 3, 5, 7, 4, 1]
    assert spread["b"]["std"] is None and spread["b"]["outliers"] == 0
    box = by(stats.box_stats(scores, "g", "x"), "g")
    assert (box["a"]["whisker_low"], box["a"]["whisker_high"], box["a"]["outliers"]) == (1, 8, 1)
    ordered = stats.order_by_categories(stats.grouped_distribution(scores, "g", "x"), "g", ["z", "b"]).collect()
    assert [(r["ordinal"], r["g"], r["count"]) for r in ordered] == [(1, "z", None), (2, "b", 1)]


def test_summary_has_both_denominators(spark, nothing):
    rows = spark.createDataFrame([(v,) for v in (-3.0, -2.0, -1.0, 0.0, None)], "x double")
    found = stats.distribution_summary(rows, "x").first()
    assert (found.n_children, found.n_measured, found.prevalence_all, found.prevalence_measured, found.outliers) == (5, 4, 20, 25, 0)
    assert stats.distribution_summary(nothing, "x").first().prevalence_all is None


def test_density_sums_to_one(spark, nothing):
    rows = spark.createDataFrame([(float(v),) for v in range(100)], "x double")
    curve = stats.kde_curve(rows, "x", 200).orderBy("x").collect()
    step = curve[1].x - curve[0].x
    assert len(curve) == 200 and 0.85 < sum(r.density for r in curve) * step < 1
    assert curve[99].density == pytest.approx(curve[100].density)
    assert stats.kde_curve(nothing, "x").count() == stats.kde_curve(rows.where("x = 1"), "x").count() == 0


def test_correlation_and_lines(spark):
    rows = spark.createDataFrame([(float(v), 2.0 * v + 1, -float(v), 4.0) for v in range(5)] + [(9.0, None, 1.0, 4.0)], "a double, b double, c double, d double")
    r = {(x.var_a, x.var_b): (x.n, x.r) for x in stats.correlation_matrix(rows, ["a", "b", "c", "d"]).collect()}
    assert r["a", "b"] == (5, pytest.approx(1)) and r["b", "c"] == (5, pytest.approx(-1)) and r["a", "d"] == (6, None)
    line = by(stats.ols_trend(rows, "b", ["a", "d"]), "predictor")
    assert (line["a"]["slope"], line["a"]["intercept"], line["a"]["r2"]) == (pytest.approx(2), pytest.approx(1), pytest.approx(1))
    assert line["d"]["slope"] is None
