"""Toxicity by weak supervision.

Voters are lexicon entries (words and word beginnings that labelled toxic texts use and others
don't) and patterns. Entries that vote alike are correlated and count as one voter. A generative
label model, fitted by expectation maximization, estimates how often each voter fires on toxic and
on other texts, and so the chance that a text is toxic. A logistic regression on the votes is
trained on those chances and scores all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.llm.common import stored
from tallakit.llm.neardup import mixed, shingles

#: Labelled documents learned from, at most.
MAX_LABELLED = 20_000
#: Lexicon entries kept, the least share of toxic texts among an entry's, and the number of entries
#: expected to look as toxic by chance, over all that are tried.
MAX_ENTRIES = 2000
MIN_SHARE = 0.9
CHANCE_ENTRIES = 0.1
#: Word beginnings that may be entries. A shorter one covers forms that no labelled text has.
PREFIXES = (4, 5)
#: Entries that share this much of their texts are one voter.
SAME_VOTER = 0.5
THRESHOLD = 0.7
#: Hashes compared to drop near copies before the lexicon is drawn.
COPY_KEYS = 6
#: Words a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000

LETTERS = re.compile(r"[^\W\d_]+")
PATTERNS = (re.compile(r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself)\b"), re.compile(r"(?i)\b(?:you|u) (?:are|r) (?:an? )?\w+!{2,}"))


def entries(word: str) -> list[str]:
    """A lower-case word as an entry, and its beginnings, marked with a star."""
    return [word, *[f"{word[:n]}*" for n in PREFIXES if len(word) > n]]


@dataclass
class Detector:
    """Lexicon entry to voter, weights of the voters, those of the patterns, and the intercept."""

    voters: dict[str, int]
    weights: np.ndarray
    intercept: float

    def votes(self, texts: list[str | None]) -> list[set[int]]:
        """The voters that fire on each text."""
        known: dict[str, tuple[int, ...]] = {}
        first_pattern = len(self.weights) - len(PATTERNS)
        result = []
        for text in texts:
            text = text or ""
            fired: set[int] = set()
            if len(known) > REMEMBERED:
                known = {}
            for word in set(LETTERS.findall(text.lower())):
                if (of := known.get(word)) is None:
                    of = known[word] = tuple(self.voters[e] for e in entries(word) if e in self.voters)
                if of:
                    fired.update(of)
            fired.update(first_pattern + k for k, p in enumerate(PATTERNS) if p.search(text))
            result.append(fired)
        return result

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margin = np.array([self.intercept + self.weights[list(v)].sum() for v in self.votes(texts)], float)
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def dissimilar(labelled: DataFrame) -> DataFrame:
    """The labelled texts without most near copies, whose shared rare words would look toxic.

    Texts with a similar set of word pairs have the same smallest hash, most of the time.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, 2) for t in batch.column(0).to_pylist()]
            keys = [[int(mixed(s + np.uint64(k)).min() >> np.uint64(1)) if len(s) else 0 for s in sets] for k in range(COPY_KEYS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(k, pa.int64()) for k in keys]],
                                             ["text", "toxic", *[f"key{k}" for k in range(COPY_KEYS)]])

    kept = labelled.select("text", "toxic").mapInArrow(add, "text string, toxic int, " + ", ".join(f"key{k} bigint" for k in range(COPY_KEYS)))
    for k in range(COPY_KEYS):
        kept = kept.dropDuplicates([f"key{k}"])
    return kept.select("text", "toxic")


def lexicon(labelled: DataFrame) -> list[str]:
    """Entries that toxic texts use and others hardly do, the most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update({e for w in set(LETTERS.findall((text or "").lower())) for e in entries(w)})
        # an entry that no toxic text here has may have one elsewhere, so all go on
        for toxic in (0, 1):
            yield pa.RecordBatch.from_arrays([pa.array(list(seen[toxic]), pa.string()), pa.array([toxic] * len(seen[toxic]), pa.int32()),
                                              pa.array(list(seen[toxic].values()), pa.int64())], ["entry", "toxic", "n"])

    counts = stored(labelled.select("text", "toxic").mapInArrow(count, "entry string, toxic int, n bigint").groupBy("entry").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("n")), "lexicon-counts")
    base, tried = labelled.agg(F.avg("toxic")).first()[0], counts.count()
    if not base or base == 1:
        return []
    share = F.col("toxic") / F.col("n")
    # Chernoff's bound on the chance of so many toxic texts at the base rate
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    surprise = F.col("n") * (share * F.log(share / base) + clean)
    chosen = counts.where((F.col("toxic") > 0) & (share >= max(MIN_SHARE, base))).where(surprise > math.log(tried / CHANCE_ENTRIES))
    return [r.entry for r in chosen.orderBy(F.desc("toxic"), "entry").limit(MAX_ENTRIES).collect()]


def merged(votes: np.ndarray, names: list[str]) -> dict[str, int]:
    """Entry to voter: an entry joins the first voter whose texts it mostly shares."""
    together = votes.T.astype(np.float32) @ votes.astype(np.float32)
    alone = np.diag(together)
    heads: list[int] = []
    voters = {}
    for k, name in enumerate(names):
        shared = [together[k, h] / min(alone[k], alone[h]) if min(alone[k], alone[h]) else 0 for h in heads]
        best = int(np.argmax(shared)) if shared else -1
        if shared and shared[best] > SAME_VOTER and together[k, heads[best]] > SAME_VOTER * alone[k]:
            voters[name] = best
        else:
            voters[name] = len(heads)
            heads.append(k)
    return voters


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Chance that each text is toxic, from the voters' estimated rates in both classes.

    Expectation maximization starts from the labels, which keep half their say throughout.
    """
    chance = labels.astype(float)
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        fires = [np.clip((weight @ votes + 0.01) / (weight.sum() + 1), 1e-5, 1 - 1e-5) for weight in (1 - chance, chance)]
        margin = np.log(prior / (1 - prior)) + votes @ (np.log(fires[1]) - np.log(fires[0])) + (1 - votes) @ (np.log1p(-fires[1]) - np.log1p(-fires[0]))
        chance = (labels + 1 / (1 + np.exp(-np.clip(margin, -50, 50)))) / 2
    return chance


def logistic(votes: np.ndarray, chance: np.ndarray, ridge: float = 0.02, rounds: int = 30) -> np.ndarray:
    """Ridge logistic regression on soft labels by Newton's method; the intercept comes last."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def learn(labelled: DataFrame, limit: int = MAX_LABELLED) -> Detector:
    """A detector from ``text`` and ``toxic`` (0 or 1) of at most ``limit`` documents.

    Without toxic examples every text gets a low score.
    """
    labelled = stored(labelled, "labelled-texts")
    names = lexicon(stored(dissimilar(labelled), "dissimilar-texts"))
    finder = Detector({e: k for k, e in enumerate(names)}, np.zeros(len(names) + len(PATTERNS)), 0.0)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [sorted(v) for v in finder.votes(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(fired, pa.list_(pa.int32()))], ["toxic", "fired"])

    # equal votes count together, so few rows come back
    rows = labelled.select("text", "toxic").mapInArrow(vote, "toxic int, fired array<int>").limit(limit).collect()
    votes = np.zeros((len(rows), len(finder.weights)))
    for k, r in enumerate(rows):
        votes[k, r.fired] = 1
    labels = np.array([r.toxic for r in rows], float)
    voters = merged(votes[:, :len(names)], names)
    count = max(voters.values(), default=-1) + 1
    grouped = np.zeros((len(rows), count + len(PATTERNS)))
    for k, name in enumerate(names):
        grouped[:, voters[name]] = np.maximum(grouped[:, voters[name]], votes[:, k])
    grouped[:, count:] = votes[:, len(names):]
    if not labels.any():
        return Detector({}, np.zeros(len(PATTERNS)), -5.0)
    *weights, intercept = logistic(grouped, label_model(grouped, labels))
    return Detector(voters, np.array(weights), float(intercept))


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``text, toxic`` of at most ``limit`` documents with a toxicity label, drawn by a hash of the id."""
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score(docs: DataFrame, detector: Detector) -> DataFrame:
    """``doc_id, score`` for every document, from 0 to 1; null and empty texts get the score of no vote."""
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
