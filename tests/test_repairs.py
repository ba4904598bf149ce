"""Edge cases of keys, codes, histograms and stored copies, on rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from tallakit.functions.keys import child_key
from tallakit.functions.text import WS, WS_CHARACTERS
from tallakit.operators.stats import histogram
from tallakit.plans import unified
from tallakit.sources.csv import read_gzip_fallback, sink_csv
from tallakit.sources.tables import POS, read_table, telling_part


def test_only_the_index_may_be_spelled_nan(spark):
    rows = [("nan", "nan", "1"), ("7", "7  2", "nan"), ("7", "7  2", "1"), ("", "7  2", "1")]
    got = [r[0] for r in spark.createDataFrame(rows, "h string, c string, i string").select(child_key("h", "c", "i")).collect()]
    assert got == ["nan-nan-1", None, "7-2-1", None]


def test_value_on_an_edge_is_in_the_bin_that_starts_there(spark):
    rows = histogram(spark.createDataFrame([(-4.5,), (-4.2,), (3.0,)], "x double"), "x", 50).collect()
    for r in rows:
        assert r.n == sum(r.bin_lo <= x < r.bin_hi or (r.bin == 50 and x == 3.0) for x in (-4.5, -4.2, 3.0))


def test_gzip_copy_without_a_part_is_not_used(spark, tmp_path):
    table = spark.range(1000).select(F.col("id").cast("string").alias("a")).repartition(4)
    plain, packed = sink_csv(table, f"{tmp_path}/t.csv"), sink_csv(table, f"{tmp_path}/t.csv.gz", compression="gzip")
    assert read_gzip_fallback(spark, packed, plain, rows=1000).first().source_file == packed
    part = next(f for f in sorted(os.listdir(packed)) if f.startswith("part-"))
    os.remove(f"{packed}/{part}")
    again = read_gzip_fallback(spark, packed, plain, rows=1000)
    assert again.count() == 1000 and again.first().source_file == plain


#: Modules made up for the tests: two households of one woman each, one of them with two children; an orphan
#: child; a household and a child that come twice, the second time with other values.
MODULES = {
    "hh_base": ("hhid,hv001,hv005,hv009,hv025,ubigeo,latitudy,longitudx", ["1 ,7,10,4,1,150101,-12,-77", "2,7,10,3,2,150102,-12,-76", "1,8,9,9,2,010101,-1,-7"]),
    "hh_services": ("hhid,hv201,hv205,hv270,shregion", ["1,11,11,3,1", "2,12,21,1,2"]),
    "member_anthro": ("hhid,ha0,ha1", ["1,1,30", "2,1,25"]),
    "woman_base": ("caseid,hhid,v012,v106", ["1  1,1,30,2", "2  1,2,25,1"]),
    "woman_anthro": ("caseid,v437,v438", ["1 1,600,1500", "2 1,550,1480"]),
    "child_anthro": ("caseid,hwidx,hw1,hw70", ["1 1,1,20,-250", "1 1,2,40,-100", "1  1,2,41,-300", "9 1,1,10,0"]),
    "birth_history": ("caseid,midx,m19,b4,m4", ["1 1,1,3100,1,6", "1 1,2,2900,2,94"]),
    "programme_rosters": ("hhid,roster", ["1,PS_VL", "1,PS_COMEDOR"]),
}


@pytest.fixture
def made_up(spark, tmp_path):
    for name, (header, rows) in MODULES.items():
        schema = ", ".join(f"{c} string" for c in header.split(","))
        spark.createDataFrame([tuple(r.split(",")) for r in rows], schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_unused_columns_are_not_read_for_the_unified_table(spark, made_up):
    plan = unified.unified_table(spark, made_up).select("HHID", "zona")._jdf.queryExecution().optimizedPlan().toString()
    assert "H0_HV025" in plan and "H0_LATITUDY" not in plan


def test_file_order_needs_only_a_part_of_the_path(spark, tmp_path):
    paths = ["/d/part-10-x.parquet", "/d/part-02-x.parquet", "/d/part-01-y.parquet"]
    start, length = telling_part(paths)
    assert sorted(paths) == sorted(paths, key=lambda p: p[start:start + length]) and length == 2
    assert telling_part(paths[:1]) == (0, 0)
    spark.range(0, 40, 1, 4).write.parquet(f"{tmp_path}/t.parquet")
    rows = read_table(spark, str(tmp_path), "t").orderBy(POS).collect()
    assert [r.id for r in rows] == list(range(40)) and {len(r[POS].file) for r in rows} == {1}
    spark.range(0, 40, 1, 4).withColumn("day", F.col("id") % 2).write.partitionBy("day").parquet(f"{tmp_path}/days.parquet")
    rows = read_table(spark, str(tmp_path), "days").orderBy(POS).collect()
    assert [r.id for r in rows] == [*range(0, 40, 2), *range(1, 40, 2)]


def test_white_space_class_holds_exactly_the_white_space(spark):
    found = spark.range(1, 0x10000).where("id NOT BETWEEN 55296 AND 57343").select(F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c"))
    assert sorted(r.c for r in found.where(F.col("c").rlike(WS)).collect()) == sorted(WS_CHARACTERS)
