"""The filter audit against applying every order of the filters to every document."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tallakit.llm import audit


def applied(rows, labels):
    """Every order applied left to right, document by document."""
    def fails(doc_id, text):
        text = text or ""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text), "E": copy}

    failing = [(part or "", fails(i, t), *labels.get(i, (0, 0))) for i, t, part in rows]
    found = []
    for part in {f[0] for f in failing}:
        here = [f for f in failing if f[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = here
            for k, x in enumerate(order, 1):
                gone = [f for f in left if f[1][x]]
                left = [f for f in left if not f[1][x]]
                shapley[x] += len(gone)
                failing_x = [f for f in here if f[1][x]]
                steps.append((x, (part, "".join(order), k, len(left), len(gone), len(failing_x) - len(gone),
                                  sum(sum(f[1].values()) == 1 for f in failing_x), sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone))))
        found += [(*row, shapley[x]) for x, row in steps]
    return sorted(found)


def test_equals_every_order_applied(spark):
    random.seed(1)
    texts = [None, "", "one Two", " ".join(f"w{k}" for k in range(250))]
    for _ in range(12):
        words = [random.choice(["a", "b", "Cap", "d"] if random.random() < 0.5 else [f"w{random.randrange(900)}"]) for _ in range(random.choice([50, 199, 200, 400]))]
        texts.append(" ".join(words) + random.choice(["", " 5%", "\n", " A" * 9]))
    rows = [(k, random.choice(texts), random.choice(["x", "x", "y", None])) for k in range(90)] + [(None, "", "x"), (3, "", "y"), (3, "", "y")]
    labels = {k: (random.randrange(2), random.randrange(2)) for k in range(0, 90, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("part", F.lit(7))
    told = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit.filter_audit(docs.repartition(5), told).collect())) == applied(rows, labels)


def test_carry_save_counts_equal_plain_ones():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 3, 4, 1000):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert audit.positional_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit.filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
