"""Quality of the children's measurements, to be read before any prevalence is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.functions.geo import geo_labels
from tallakit.functions.numeric import sentinel_to_null
from tallakit.functions.text import normalize_key
from tallakit.operators.clean import clean_module
from tallakit.operators.dedup import first_row_per_key
from tallakit.plans.survey import NATIONAL
from tallakit.sources.tables import POS, read_table

#: Codes of an untaken measurement. Shorter codes of other questions, such as 97, are real sizes here.
UNMEASURED = (9996, 9997, 9998, 9999)
#: Scores outside these bounds are taken for errors of measurement.
PLAUSIBLE = {"haz": (-6, 6), "waz": (-6, 5), "whz": (-5, 5)}


def _digit_preference(value: str) -> Column:
    """Half the distance of the last digits' shares from a tenth each: 0 without preference, 0.9 for one digit only."""
    x = F.col(value)
    whole = (x >= 0) & (x == F.floor(x))
    n = F.count_if(whole)
    distance = sum((F.abs(F.try_divide(F.count_if(whole & (x % 10 == d)), n) - 0.1) for d in range(10)), F.lit(0.0))
    return distance / 2


def measurement_quality(rows: DataFrame) -> DataFrame:
    """Coverage, implausible scores, spread and digit preference per ``area`` and for the country.

    ``rows`` has ``area``, the scores ``haz, waz, whz``, and ``height, weight`` as written down. The country has
    a row even without any children.
    """
    implausible = F.lit(False)
    for score, (low, high) in PLAUSIBLE.items():
        implausible = implausible | F.coalesce(~F.col(score).between(low, high), F.lit(False))
    twice = rows.withColumn("area", F.explode(F.array(F.lit(NATIONAL), F.col("area"))))
    found = twice.groupBy("area").agg(
        F.count(F.lit(1)).alias("children"), F.count("haz").alias("measured"), F.count_if(implausible).alias("implausible"),
        F.stddev_samp(F.when(F.col("haz").between(*PLAUSIBLE["haz"]), F.col("haz"))).alias("sd_haz"),
        _digit_preference("height").alias("height_digits"), _digit_preference("weight").alias("weight_digits"))
    country = rows.sparkSession.range(1).select(F.lit(NATIONAL).alias("area"))
    return found.join(country, "area", "full_outer").select(
        "area", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("children", "measured", "implausible")],
        "sd_haz", "height_digits", "weight_digits")


def anthropometry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement quality for the country and every department; a child lives where its mother was first listed."""
    module = spec.CHILD_BASE
    children = clean_module(read_table(spark, data_dir, module.table), module.prefix, module.keys)
    women = read_table(spark, data_dir, "woman_base").select(normalize_key("caseid").alias("CASEID"), "ubigeo", POS)
    homes = first_row_per_key(women.where("CASEID IS NOT NULL"), ["CASEID"]).drop(POS)

    def number(column: str) -> Column:
        return sentinel_to_null(f"{module.prefix}_{column}", UNMEASURED)

    return measurement_quality(children.join(homes, "CASEID", "left").select(
        geo_labels("ubigeo")["departamento"].alias("area"), (number("HW70") / 100).alias("haz"), (number("HW71") / 100).alias("waz"),
        (number("HW72") / 100).alias("whz"), number("HW3").alias("height"), number("HW2").alias("weight")))
