"""Language identification by interpolated Kneser-Ney character models.

Every language gets a model of four-letter sequences inside words. The models share sorted arrays
of packed sequences with one column of log-probabilities per language; sequences that no language
has seen fall back to shorter ones. A text gets the language with the lowest cross-entropy per
letter, a calibrated confidence, and is rejected when even that entropy is unusual for the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Labelled documents learned from, per language, about.
MAX_PER_LANGUAGE = 1500
#: Letters scored together, a bound on memory.
CHUNK = 1_000_000
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


def letters(text: str | None) -> list[str]:
    """Runs of letters in lower case, each with three blanks before it and one after it."""
    return [f"   {x} " for x in LETTERS.findall((text or "").lower())]


def packed(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four-letter sequences of words, 16 bits a letter, and how many each word has."""
    joined = "".join(found)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    keys = (codes[:-3] << np.uint64(48)) | (codes[1:-2] << np.uint64(32)) | (codes[2:-1] << np.uint64(16)) | codes[3:]
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(found) else np.zeros(0, np.int64)
    inside = np.ones(len(codes), bool)
    for k in range(1, ORDER):  # sequences that run into the next word
        inside[(starts + lengths - k)] = False
    return keys[inside[:len(keys)]], lengths - (ORDER - 1)


@dataclass
class Level:
    """Sequences of one length, sorted, with log-probabilities, and the weights of their histories."""

    keys: np.ndarray
    values: np.ndarray
    histories: np.ndarray
    weights: np.ndarray


def lookup(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class Model:
    languages: list[str]
    levels: list[Level]
    floor: float
    sharpness: float = 1.0
    usual: tuple[float, ...] = ()

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log-probability of each sequence's last letter after the others, per language."""
        if not order:
            return np.full((len(keys), len(self.languages)), self.floor)
        level = self.levels[order - 1]
        at, found = lookup(level.keys, keys)
        result = level.values[at].astype(np.float64)
        if not found.all():
            missing = keys[~found]
            lower = self.log_probability(missing & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            back, known = lookup(level.histories, missing >> np.uint64(16))
            result[~found] = lower + np.where(known[:, None], level.weights[back], 0.0)
        return result

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of every text and language, and the letters counted."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        words, owners, size = [], [], 0

        def add() -> None:
            nonlocal words, owners, size
            if words:
                coded = pa.array(words).dictionary_encode()
                keys, lengths = packed(coded.dictionary.to_pylist())
                distinct, inverse = np.unique(keys, return_inverse=True)
                sums = np.add.reduceat(self.log_probability(distinct)[inverse], np.concatenate([[0], np.cumsum(lengths)[:-1]]))
                of = coded.indices.to_numpy()
                owner = np.repeat([o for o, _ in owners], [n for _, n in owners])
                for k in range(total.shape[1]):
                    total[:, k] += np.bincount(owner, sums[of, k], len(texts))
                count[:] += np.bincount(owner, lengths[of], len(texts))
            words, owners, size = [], [], 0

        for k, text in enumerate(texts):
            found = letters(text)
            words += found
            owners.append((k, len(found)))
            size += len(text or "")
            if size >= CHUNK:
                add()
        add()
        return -total / np.maximum(count, 1)[:, None], count


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Interpolated models of all languages from their counts of four-letter sequences."""
    languages = sorted(counts)
    width = len(languages)
    alphabet = len(np.unique(np.concatenate([k & np.uint64(0xFFFF) for k, _ in counts.values()])))
    model = Model(languages, [], -float(np.log(alphabet + 1)))
    for order in range(1, ORDER + 1):
        tables = {}
        for name, (keys, n) in counts.items():
            for length in range(ORDER - 1, order - 1, -1):  # shorter ones count the letters seen before them
                keys, n = np.unique(keys & np.uint64((1 << 16 * length) - 1), return_counts=True)
            tables[name] = keys, n.astype(np.float64)
        level = Level(np.unique(np.concatenate([t[0] for t in tables.values()])), None, None, None)
        level.histories = np.unique(level.keys >> np.uint64(16))
        level.weights = np.zeros((len(level.histories), width), np.float32)
        lower = model.log_probability(level.keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        level.values = np.empty((len(level.keys), width), np.float32)
        of_history = np.searchsorted(level.histories, level.keys >> np.uint64(16))
        for k, name in enumerate(languages):
            keys, n = tables[name]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            here = np.zeros(len(level.keys))
            here[np.searchsorted(level.keys, keys)] = n
            total = np.bincount(of_history, here, len(level.histories))
            kinds = np.bincount(of_history, here > 0, len(level.histories))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            level.weights[:, k] = np.log(weight)
            level.values[:, k] = np.log(np.maximum(here - discount, 0) / np.maximum(total, 1)[of_history]
                                        + weight[of_history] * np.exp(lower[:, k]))
        model.levels.append(level)
    return model


def learn(labelled: DataFrame, limit: int = MAX_PER_LANGUAGE) -> Model | None:
    """A model from ``doc_id, text, lang``, fitted on about ``limit`` whole documents per language.

    A tenth of them is left out of the counts and calibrates confidence and rejection. Without
    labelled letters there is no model.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    draw = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    share = F.broadcast(labelled.groupBy("lang").agg((limit / F.count("*")).alias("share")))
    sample = labelled.join(share, "lang").where(draw < F.col("share"))
    sample = sample.withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).extend(letters(text))
            for lang, found in texts.items():
                if found:
                    keys, n = np.unique(packed(found)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

    counts = (sample.where("NOT held").select("lang", "text").mapInArrow(count, "lang string, key bigint, n bigint")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    by_language = {}
    for name, rows in counts.groupby("lang"):
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        by_language[name] = keys[order], rows["n"].to_numpy()[order]
    model = kneser_ney(by_language)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, n = model.entropies(batch.column(1).to_pylist())
            keep = n > 0
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep)), pa.array(list(entropy[keep]), pa.list_(pa.float64()))], ["lang", "entropy"])

    held = sample.where("held").select("lang", "text").mapInArrow(score, "lang string, entropy array<double>").collect()
    held = [r for r in held if r.lang in by_language]
    if held:
        entropy, truth = np.array([r.entropy for r in held]), np.array([model.languages.index(r.lang) for r in held])
        right = np.arange(len(held)), truth
        losses = {s: -np.log(np.maximum(softmax(-s * entropy)[right], 1e-6)).mean() for s in 2.0 ** np.arange(0, 7)}
        model.sharpness = min(losses, key=losses.get)
        own = entropy[right]
        model.usual = tuple(float(np.median(own[truth == k]) + 6 * own[truth == k].std() + 0.5) if (truth == k).any() else np.inf
                            for k in range(len(model.languages)))
    else:
        model.usual = (np.inf,) * len(model.languages)
    return model


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, entropy, rejected`` for every document.

    ``lang_pred`` is the likeliest language the model knows, ``score`` its confidence from 0 to 1.
    Null texts and texts without a letter get ``und`` and 0, as does everything without a model.
    ``rejected`` marks those and texts that are unlike the language they come closest to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            size = batch.num_rows
            if model is None or not size:
                best = [pa.array([UNKNOWN] * size, pa.string()), pa.array([0.0] * size, pa.float64()),
                        pa.array([None] * size, pa.float64()), pa.array([True] * size, pa.bool_())]
            else:
                entropy, n = model.entropies(batch.column(1).to_pylist())
                at, some = entropy.argmin(axis=1), n > 0
                least = entropy[np.arange(size), at]
                names = np.where(some, np.array(model.languages, object)[at], UNKNOWN)
                sure = np.where(some, softmax(-model.sharpness * entropy).max(axis=1), 0.0)
                best = [pa.array(names, pa.string()), pa.array(sure), pa.array(least, mask=~some),
                        pa.array(~some | (least > np.array(model.usual)[at]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *best], ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, entropy double, rejected boolean")
