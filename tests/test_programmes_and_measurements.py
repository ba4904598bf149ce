"""Programme tables, measurement quality and extended predictors against answers worked out by hand, and their laws."""

import math

import pytest
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.plans import measurements, programmes

VL = "programa_ps_vl"


def children(spark, rows):
    """Made-up children: stratum, in the milk programme, stunted. No other programme has members."""
    table = spark.createDataFrame(rows, f"riqueza string, {VL} int, {spec.LABEL} int")
    return table.withColumns({flag: F.lit(0) for flag in programmes.FLAGS if flag != VL})


def test_coverage_counts_inside_and_outside(spark):
    table = children(spark, [("Pobre", 1, 1), ("Pobre", 1, 0), ("Pobre", 0, 0), ("Pobre", 0, None), (None, 1, 1), ("Rico", 1, 1)])
    found = {(r.programa, r.riqueza): tuple(r)[2:] for r in programmes.coverage(table).collect()}
    assert len(found) == 14
    assert found[VL, "Pobre"] == (3, 2, pytest.approx(2 / 3), 1, 0, 0.5, 0.0)
    assert found[VL, "Rico"] == (1, 1, 1.0, 1, 0, 1.0, None)
    assert found["programa_ps_trabaja", "Pobre"] == (3, 0, 0.0, 0, 1, None, pytest.approx(1 / 3))
    assert programmes.coverage(table.limit(0)).count() == 0


def test_members_are_compared_within_their_stratum(spark):
    # a: 2 members, 1 stunted; 2 others, none stunted. b: 1 member, stunted; 1 other, stunted. c: a member without a match.
    table = children(spark, [("a", 1, 1), ("a", 1, 0), ("a", 0, 0), ("a", 0, 0), ("b", 1, 1), ("b", 0, 1), ("c", 1, 1), ("d", 0, 1)])
    found = {r.programa: tuple(r)[1:] for r in programmes.matched_difference(table, ["riqueza"]).collect()}
    assert set(found) == set(programmes.FLAGS)
    variance = (2 / 3) ** 2 * 0.25 * 0.75 * (1 / 2 + 1 / 2)
    assert found[VL] == pytest.approx((4, 3, 2 / 3, 1 / 3, 1 / 3, math.sqrt(variance)))
    assert found["programa_ps_trabaja"] == (0, 0, None, None, None, None)
    empty = programmes.matched_difference(table.limit(0), ["riqueza"]).collect()
    assert len(empty) == 7 and all(tuple(r)[1:] == (0, 0, None, None, None, None) for r in empty)


def test_measurement_quality_by_hand(spark):
    rows = [("A", -6.0, 5.0, 5.0, 700.0, 97.0), ("A", 2.0, 5.1, None, 710.0, 98.5), ("A", None, None, None, None, None),
            ("B", 6.5, None, -5.5, 711.0, -10.0)]
    table = spark.createDataFrame(rows, "area string, haz double, waz double, whz double, height double, weight double")
    found = {r.area: tuple(r)[1:] for r in measurements.measurement_quality(table).collect()}
    assert found["A"] == (3, 2, 1, pytest.approx(8 / math.sqrt(2)), pytest.approx(0.9), pytest.approx(0.9))
    assert found["B"] == (1, 1, 1, None, pytest.approx(0.9), None)
    # last digits 0, 0, 1: (2/3 - 0.1 + 1/3 - 0.1 + 0.8) / 2
    assert found["Nacional"] == (4, 3, 2, pytest.approx(8 / math.sqrt(2)), pytest.approx(0.8), pytest.approx(0.9))
    assert [tuple(r) for r in measurements.measurement_quality(table.limit(0)).collect()] == [("Nacional", 0, 0, 0, None, None, None)]


def test_departments_add_up_to_the_country(spark, any_dir):
    found = {r.area: r for r in measurements.anthropometry_quality(spark, any_dir).collect()}
    country = found.pop("Nacional")
    assert country.children > 0
    for column in ("children", "measured", "implausible"):
        assert sum(r[column] for r in found.values()) == country[column]


def test_programme_jobs_on_whole_tables(spark, any_dir):
    reached = programmes.programme_coverage(spark, any_dir).toPandas()
    assert len(reached) == 7 * reached.riqueza.nunique() > 0
    assert (reached.groupby("riqueza").children.nunique() == 1).all()
    assert (reached.assign(s=reached.stunted_members + reached.stunted_others).groupby("riqueza").s.nunique() == 1).all()
    effect = programmes.programme_effect(spark, any_dir).toPandas()
    assert len(effect) == 7 and (effect.matched <= effect.members).all()
