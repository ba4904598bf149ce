"""Near-duplicate groups and exact search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallakit.llm import neardup, topk


def plain_groups(texts, size, percent):
    sets = {k: set(neardup.shingles(t, size).tolist()) for k, t in texts.items()}
    group = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    random.seed(size)
    texts = {}
    for base in range(12):
        words = [f"w{random.randrange(2000)}" for _ in range(random.choice([1, 3, 40, 300]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(random.choice([0, 0, 1, 4, 9])):
                copy[random.randrange(len(copy))] = "Edited"
            texts[len(texts) * 3 + 1] = " ".join(copy)
    texts |= {2: None, 5: "", 8: "\n\t", 11: "one", 14: "ONE"}
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id long, text string, node long")
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, shingle_words=size).collect()}
    assert found == plain_groups(texts, size, 80)
    kept = neardup.without_copies(docs, shingle_words=size)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found.values())


def test_one_row_of_every_group_stays(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    near = one + " more"
    rows = [(1, one), (1, one), (2, near), (None, one), (3, ""), (3, ""), (4, ""), (None, two), (None, two), (None, two + " more"), (1, "another text")]
    kept = neardup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "b0"), (1, "a0"), (1, "an"), (3, ""), (4, "")]


def test_a_shared_passage_links_only_texts_that_are_similar_enough(spark):
    random.seed(9)
    passage = " ".join(f"p{i}" for i in range(200))
    texts = {k: passage + "".join(f" own{k}x{i}" for i in range(random.choice([10, 24, 30, 38, 60]))) for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert found == plain_groups(texts, 5, 80)
    assert 1 < len(set(found.values())) < len(texts)


def test_similar_texts_share_one_of_their_rarest_shingles(spark):
    random.seed(10)
    base = [f"w{random.randrange(500)}" for _ in range(120)]
    texts = {k: " ".join(f"e{k}" if random.random() < 0.05 else w for w in base) for k in range(40)}
    rows = spark.createDataFrame(list(texts.items()), "node long, text string")
    dealt = {}
    for r in neardup.rarest(rows, 2, 0.8).collect():
        dealt.setdefault(r.node, {})[r.bucket] = (r.length, r.most)
    sets = {k: set(neardup.shingles(t, 2).tolist()) for k, t in texts.items()}
    similar = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert similar
    for a, b in similar:
        assert any(dealt[a][k][0] <= dealt[b][k][1] and dealt[b][k][0] <= dealt[a][k][1] for k in dealt[a].keys() & dealt[b].keys())


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 300).astype(np.uint64)
    b = np.concatenate([a[:240], rng.integers(0, 2**63, 60).astype(np.uint64)])
    one, two = neardup.signatures(np.concatenate([a, b]), np.repeat([0, 1], 300), 2)
    assert abs((one == two).mean() - 240 / 360) < 0.12


def test_no_documents(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:180] = vectors[50]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(900, None, "x"), (950, [float("nan")] * 8, "x"), (1000, [1.0, 2.0], "x"), (1050, [1e8] * 8, "x"), (1100, [3e38] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") % 50 == 0, 5).collect())
    whole = np.floor(256 * vectors.astype(float))
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        expected += [(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(best)]
    assert found == expected


def test_search_with_large_components(spark):
    rows = [(k, [float(k * 10**5), 1.0]) for k in range(55)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 50, 2).collect()
    assert sorted(tuple(r) for r in found) == [(50, n, k, 256**2 * (50 * k * 10**10 + 1)) for n, k in ((1, 54), (2, 53))]


def test_search_without_vectors(spark):
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 2).count() == 0


def test_blocks_of_vectors_are_never_broadcast(spark):
    rows = [(k, [float(k % 7), float(k % 5)]) for k in range(300)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").select("id", topk.integers(F.col("v")).alias("v"))
    held, asked = topk.blocks(vectors, 100, "candidates"), topk.with_state(topk.blocks(vectors, 50, "queries"), None, 0)
    pairs = topk.scored(asked, held, None, "query_id bigint")
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1  # only the row per vector length
