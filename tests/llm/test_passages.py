"""Repeated passages against counting every window of every text."""

import random
from collections import Counter

import pytest

from tallakit.llm import passages


def plain(texts, window):
    words = [(t or "").split() for t in texts]
    times = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if times[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        found.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return found


def corpus(seed):
    """Made-up texts: unique ones, copies with edits, shared passages, a frequent line and runs of one word."""
    random.seed(seed)

    def fresh(n):
        return [f"w{random.randrange(400)}" for _ in range(n)]

    passage, line, base = fresh(60), fresh(20), fresh(200)
    texts = [None, "", "one", " ".join(passage), "a " * 50, "b " * 34, "b " * 36]
    for _ in range(40):
        texts.append(" ".join(fresh(random.choice([5, 40])) + passage[:random.choice([33, 35, 37, 60])] + fresh(30)))
        texts.append(" ".join(fresh(random.choice([0, 17, 40])) + line + fresh(25)))
        copy = list(base)
        for _ in range(random.choice([0, 1, 3])):
            copy[random.randrange(200)] = "Edited"
        texts.append("\n".join(copy))
    return texts


@pytest.mark.parametrize("crowd", [2000, 5])
def test_equals_counting_every_window(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    texts = corpus(crowd)
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, key long")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeats(docs).collect()}
    assert [found[k] for k in range(len(texts))] == plain(texts, 35)


def test_repeated_rows_and_rows_without_id(spark):
    text, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    docs = spark.createDataFrame([(1, text), (1, text), (None, other), (None, None), (2, other + " more"), (3, "short"), (3, "short")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in passages.without_repeats(docs).collect())
    assert found == [(0, 0, 0, ""), (0, 40, 40, ""), (1, 40, 40, ""), (1, 40, 40, ""), (2, 41, 40, "more"), (3, 1, 0, "short"), (3, 1, 0, "short")]


def test_matching_statistics():
    random.seed(3)
    automaton, added = passages.SuffixAutomaton(), []
    for _ in range(30):
        words = [random.randrange(3) for _ in range(random.randrange(1, 15))]
        longest = [max((n for n in range(1, end + 1) if any(words[end - n:end] == t[i:i + n] for t in added for i in range(len(t)))), default=0)
                   for end in range(1, len(words) + 1)]
        assert list(automaton.matches(words)) == longest
        automaton.add(words)
        added.append(words)


def test_no_documents(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
