"""What every filter of a chain removes, in every order of the chain, from one pass over the texts.

Each document is judged once by every filter. Its failures give a survival word: bit ``s`` of 32 says
whether the document survives the subset ``s`` of the five filters. Positional popcounts of these words,
added with carry-save adders, give the survivors of every subset per part and label; all figures of all
120 orders are differences of those.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.llm.common import stored

#: The filters by letter; a document fails one under this condition.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 2% of the characters are capitals A-Z",
    "D": "holds one of # $ % & * |",
    "E": "a document with a smaller id has the same text",
}
LETTERS = "".join(FILTERS)
SUBSETS = 1 << len(FILTERS)
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

#: Survival word of every combination of failures: bit s is set if no filter of subset s fails.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def failures(text: str | None) -> int:
    """Bit k is set if the text fails the k-th of the filters that look at one text only (A to D)."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * len(text or "")) << 2 | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    A carry-save adder turns three words of one weight into one of the same and one of twice the weight,
    for all 32 positions at once. Only the last two words of every weight are taken apart into bits.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [np.empty(0, np.uint32)]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        for word in words.tolist():
            counts += weight * (word >> np.arange(32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def judged(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id, part, text_key, failed`` for every document: its own failures and a 128-bit key of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, keys = [], []
            for text in batch.column(2):
                text = text.as_py()
                failed.append(failures(text))
                keys.append(xxhash.xxh3_128_digest((text or "").encode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(failed, pa.int32())],
                                             ["doc_id", "part", "text_key", "failed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    return rows.mapInArrow(run, "doc_id bigint, part string, text_key binary, failed int")


def survivors(words: DataFrame) -> DataFrame:
    """``part, subset, n, good, toxic``: documents, good ones and toxic ones that survive every subset of filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, word, good, toxic = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            names, code = np.unique(part.astype(str), return_inverse=True)
            order = np.argsort(code, kind="stable")
            for name, rows in zip(names.tolist(), np.split(order, np.cumsum(np.bincount(code, minlength=len(names)))[:-1])):
                here = word[rows].astype(np.uint32)
                counts = [positional_counts(w) for w in (here, here[good[rows]], here[toxic[rows]])]
                yield pa.RecordBatch.from_arrays([pa.array([name] * SUBSETS), pa.array(np.arange(SUBSETS, dtype=np.int32)), *map(pa.array, counts)],
                                                 ["part", "subset", "n", "good", "toxic"])

    found = words.select("part", "word", "good", "toxic").mapInArrow(run, "part string, subset int, n bigint, good bigint, toxic bigint")
    return found.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def report(n: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """One row per order of the filters and step, from the survivors of every subset of one part."""
    k = len(LETTERS)
    everything = SUBSETS - 1
    shapley = {}
    for f in range(k):
        others = [s for s in range(SUBSETS) if not s >> f & 1]
        orders = {s: math.factorial(s.bit_count()) * math.factorial(k - 1 - s.bit_count()) for s in others}
        shapley[f] = sum(orders[s] * (n[s] - n[s | 1 << f]) for s in others)
    for order in itertools.permutations(range(k)):
        name, before = "".join(LETTERS[f] for f in order), 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = n[before] - n[after]
            yield (name, step, n[after], removed, n[0] - n[1 << f] - removed, n[everything & ~(1 << f)] - n[everything],
                   good[before] - good[after], toxic[before] - toxic[after], shapley[f])
            before = after


def filter_audit(docs: DataFrame, labels: DataFrame, *, part: str = "source") -> DataFrame:
    """Figures of every filter at every step of every order, per value of the column ``part``.

    Columns: ``part, filter_order, step``, then documents of the part: ``kept`` after the step, ``removed``
    in it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails`` (failing this filter
    only), ``good_lost`` and ``toxic_lost`` (removed in it, labelled quality 1 or toxic 1), and ``shapley``
    (removed by the filter, summed over all orders).

    A null text is an empty one; a null part is the empty string. Repeated rows count each, and none is a
    copy of another with the same id; a row without an id is no copy and has no labels. If a label row
    repeats, one saying 1 decides. No documents give no rows. Other columns are ignored.
    """
    texts = stored(judged(docs, part), "judged-documents")
    # The one row of each text that isn't a copy is found by text and id together, so no key is frequent.
    first = texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    failed = F.col("failed") + F.when(copy, 1 << LETTERS.index("E")).otherwise(0)
    word = F.element_at(F.array(*[F.lit(int(w)) for w in WORDS]), failed + 1)
    marked = texts.join(first, ["doc_id", "text_key"], "left").join(known, "doc_id", "left").select(
        "part", word.cast("long").alias("word"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    figures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, good, toxic = ([s[c] for s in row["subsets"]] for c in ("n", "good", "toxic"))
                columns = list(zip(*report(n, good, toxic)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(columns[0])), pa.array(columns[0]), pa.array(columns[1], pa.int32()),
                     *[pa.array(c, pa.int64()) for c in columns[2:]]], ["part", "filter_order", "step", *figures])

    per_part = survivors(marked).groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("subsets"))
    return per_part.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in figures))
