"""The whole corpus pipeline on small tables with odd rows, and on an empty one."""

import random

import pytest

import corpus_pipeline
from tallakit.llm.common import stored
from tallakit.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def data_folder(spark, docs, labels):
    path = work_dir(spark, "corpus")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def folder(spark):
    # Words and the key are made up for the test.
    rng = random.Random(5)
    known = [f"w{k}" for k in range(400)]
    texts = {k: " ".join(rng.choices(known, k=80)) for k in range(60)}
    texts[7] += " password=Zk3vQ9xT7mB2nL5w and more"
    texts |= {100: texts[3], 101: texts[3] + " end", 102: None, 103: "", 104: "too short"}
    rows = [(k, t, "en", "ab"[k % 2] if k % 5 else None, len(t or "")) for k, t in texts.items()]
    rows += [rows[9], rows[9], (None, texts[11], None, None, None)]
    return data_folder(spark, rows, [(k, 1, 0) for k in range(60)] + [(104, 0, 0)])


def test_every_stage_takes_effect(spark, folder):
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        after[name] = docs
    columns = [f.name for f in spark.createDataFrame([], DOCS).schema]
    assert all(df.columns == columns for name, df in after.items() if name != "packing")
    judged = {r.doc_id for r in after["quality rules"].collect()}
    assert judged == {None, 100, 101, *range(60)}
    kept = sorted(r.doc_id for r in after["near duplicates"].collect())
    assert kept == list(range(60))
    redacted = {r.doc_id: r for r in after["secrets"].collect()}
    assert len(redacted) == 60 and redacted[7].text.endswith(" [secret] and more") and redacted[7].n_chars == len(redacted[7].text)
    assert {r.doc_id for r in after["source mix"].collect()} <= set(range(60))
    assert after["packing"].count() > 0


def test_an_empty_table_gives_no_sequences(spark):
    assert corpus_pipeline.run(spark, data_folder(spark, [], [])).count() == 0
