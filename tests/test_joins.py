"""Outer joins of modules with blank keys."""

from tallakit.operators.joins import outer_join


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_null_keys_match_nothing_and_stay(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 3)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("c", 30), (None, 3)], "k string, y int")
    full = outer_join(left, right, ["k"])
    assert full.columns == ["k", "x", "y"]
    assert _rows(full) == sorted([("a", 1, 10), ("b", 2, None), ("c", None, 30), (None, 3, None), (None, 3, None),
                                  (None, None, 3)], key=str)
    assert _rows(outer_join(left, right, ["k"], "left")) == sorted(
        [("a", 1, 10), ("b", 2, None), (None, 3, None), (None, 3, None)], key=str)


def test_a_partly_null_key_matches_nothing(spark):
    rows = [("a", None, 1), ("a", "i", 2)]
    left = spark.createDataFrame(rows, "k string, i string, x int")
    right = spark.createDataFrame(rows, "k string, i string, y int")
    assert _rows(outer_join(left, right, ["k", "i"])) == sorted(
        [("a", "i", 2, 2), ("a", None, 1, None), ("a", None, None, 1)], key=str)
