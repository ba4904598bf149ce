"""Reports leave files behind that hold what the job returns."""

import pytest

from tallakit.plans import  statistics
from tallakit.session import work_dir
from tallakit.sources.csv import read_csv_text


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_descriptive_report_is_written_in_parts(spark, any_dir):
    out = work_dir(spark, "study")
    report = statistics.descriptive_report(spark, any_dir, out)
    assert report.dtypes == [("part", "string"), ("group_value", "string"), ("statistic", "string"), ("value", "double")]
    for part, table in statistics.descriptive_parts(spark, any_dir).items():
        assert rows(report.where(report.part == part).drop("part")) == rows(table)
        assert read_csv_text(spark, f"{out}/{part}.csv").count() == table.count()
