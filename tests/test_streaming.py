"""A stopped and resumed stream keeps the first arrival of every key, once."""

import shutil

import pandas as pd

from tallakit.operators.clean import clean_module
from tallakit.streaming import ingest

COLUMNS = ["caseid", "hwidx", "hw1"]
# Made-up rows: repeats within a file and across files, keys that differ by white space, null keys, blank cells.
FILES = [
    [(" 1  1", "1", "10"), ("1 1", "1", "11"), (None, "1", "12"), ("2", "1", " ")],
    [("2", "1", "20"), ("3", "1", "21"), (None, "1", "22"), ("1 1 ", "2", "23")],
    [("3", "1", "30"), ("3", "1", "31")],
    [("4", None, "40"), ("1 1", "1", "41"), ("4", None, "42")],
]


def _arrive(tmp_path, numbers):
    (tmp_path / "in").mkdir(exist_ok=True)
    for i in numbers:
        path = tmp_path / f"{i}.parquet"
        pd.DataFrame(FILES[i], columns=COLUMNS).to_parquet(path)
        shutil.copy(path, tmp_path / "in" / f"{i:05d}.parquet")


def _ingest(spark, tmp_path):
    return ingest.ingest_module(spark, str(tmp_path / "in"), COLUMNS, "C44", ("caseid", "hwidx"),
                                str(tmp_path / "table"), str(tmp_path / "checkpoint"))


def test_resumed_stream_equals_one_cleaning_of_all_rows(spark, tmp_path):
    _arrive(tmp_path, [0, 1])
    _ingest(spark, tmp_path)
    _arrive(tmp_path, [2, 3])
    found = sorted(map(tuple, _ingest(spark, tmp_path).collect()), key=str)
    rows = [(*row, i) for i, row in enumerate(row for file in FILES for row in file)]
    whole = clean_module(spark.createDataFrame(rows, "caseid string, hwidx string, hw1 string, _pos int"), "C44", ("caseid", "hwidx"))
    assert found == sorted(map(tuple, whole.drop("_pos").collect()), key=str)
    assert len(found) == 6
    assert sorted(map(tuple, _ingest(spark, tmp_path).collect()), key=str) == found  # nothing new arrived


def test_a_batch_does_not_read_what_was_stored(spark, tmp_path):
    _arrive(tmp_path, [0, 1])
    _ingest(spark, tmp_path)
    _arrive(tmp_path, [2, 3])
    later = ingest.ingest_module(spark, str(tmp_path / "in"), COLUMNS, "C44", ("caseid", "hwidx"),
                                 str(tmp_path / "later"), str(tmp_path / "checkpoint"))
    assert [tuple(r) for r in later.collect()] == [("4", None, "40")]  # known keys are told by the state alone
