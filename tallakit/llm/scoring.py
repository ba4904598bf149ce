"""Score texts with a language model that mixes bit predictors.

A text is its words, each closed by a blank, and an end. The model spells a word bit by bit.
Predictors with hashed contexts (the place in the word and the last one to four bytes) count how
often each bit followed. A logistic mixer, trained online, combines them with weights that a gate
picks by how much the longest contexts have seen; an adaptive map then corrects the result by what
really happened at that estimate. A word that the corpus has is also predicted by its frequency; the
share of words seen once says how far to trust the spelling instead. What followed the word before,
anywhere in the corpus, refines that: the more often the word before was seen, the more its followers
count. Within a text, the words so far predict the next one too, by several degrees of trust that are
weighed by how well each did.

Spelling needs only the word, so every distinct word of a range is scored once. Texts are read once:
each task cuts its own into chunks of bounded size and writes them as word numbers. A chunk sends its
distinct words, in the order of their hashes and cut into ranges. Each range is added up and spelled in
one task, and the answers go back in the same order, so that they need no keys. Pairs of words are
counted in the same way, by their hash alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count as numbers

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallakit.llm.common import stored, words

#: Bytes that a predictor looks back, and the counters of each.
LOOK_BACK = (0, 1, 2, 3, 4)
SLOTS = 1 << 18
PART = 1 << 15
#: About as many distinct words make a lesson of the mixer; every word is in one.
MIXER_WORDS = 60_000
CHUNK_CHARACTERS = 24_000_000
BATCH_WORDS = 50_000
GATES, STEPS = 8, 33
#: Bits of the hash of a word pair, and bits of any hash that choose its range.
PAIR_BITS = 40
#: A word seen c times has about c ** NOVELTY different followers: the weight of the prediction without it.
NOVELTY = 0.75

#: Degrees of trust in a text's own words.
OWN = (0.0, 0.02, 0.1, 0.3, 0.6, 0.9)


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def contexts(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the words with their blanks, a hash per look-back and byte, and the words' lengths."""
    codes = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = np.empty((len(LOOK_BACK), len(codes)), np.uint32)
    seen = np.minimum(place, 15).astype(np.uint32)
    hashes[0] = seen * np.uint32(0x9E3779B1)
    seen = np.zeros(len(codes), np.uint32)
    for back in LOOK_BACK[1:]:
        before = np.zeros(len(codes), np.uint32)
        before[back:] = codes[:-back]
        before[place < back] = 0
        seen = (seen + before + np.uint32(back)) * np.uint32(0x85EBCA6B)
        hashes[back] = seen ^ (seen >> np.uint32(15))
    return codes, hashes, lengths


def bits(codes: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: its value, and the counter of every predictor."""
    node = np.ones(len(codes), np.uint32)
    for shift in range(7, -1, -1):
        bit = (codes >> np.uint8(shift)) & np.uint8(1)
        slot = (hashes + node * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
        yield bit, (slot ^ (slot >> np.uint32(15))) & np.uint32(SLOTS - 1)
        node = (node << np.uint32(1)) | bit


@dataclass
class Speller:
    """Bit counters of all predictors, mixer weights by gate, and the adaptive map."""

    counts: np.ndarray  # predictor, bit value, slot
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, len(LOOK_BACK)), 0.4))
    corrected: np.ndarray = field(default_factory=lambda: squash(np.linspace(-8, 8, STEPS)))

    def inputs(self, bit: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretched predictions and gate of every bit, as if the bit itself had not been counted."""
        if not hasattr(self, "_without"):
            stretched, seen = np.empty((len(LOOK_BACK), 2 * SLOTS)), []
            for k, (zeros, ones) in enumerate(self.counts.astype(float)):
                n0, n1 = np.concatenate([np.maximum(zeros - 1, 0), zeros]), np.concatenate([ones, np.maximum(ones - 1, 0)])
                stretched[k] = np.log((n1 + 0.02) / (n0 + 0.02))
                seen.append(n0 + n1)
            self._without = stretched, (np.log2(1 + seen[3]).astype(int) // 2).astype(np.int8), (seen[4] > 1).astype(np.int8)
        stretched, third, fourth = self._without
        at = slot + bit * np.uint32(SLOTS)
        return (np.stack([known.take(k) for known, k in zip(stretched, at)]),
                np.minimum(third.take(at[3]) + fourth.take(at[4]), GATES - 1).astype(np.int64))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of the mixer by counter, and what the two longest contexts add to the gate."""
        if not hasattr(self, "_tables"):
            n0, n1 = self.counts[:, 0].astype(float), self.counts[:, 1].astype(float)
            self._tables = (stretch((n1 + 0.02) / (n0 + n1 + 0.04)).astype(np.float32),
                            (np.log2(1 + n0[3] + n1[3]).astype(int) // 2).astype(np.int8), (n0[4] + n1[4] > 1).astype(np.int8))
        return self._tables

    def learn(self, found: list[bytes], rate: float = 0.02, size: int = 2048) -> None:
        """One online pass of the mixer over words that are in the counts, then the adaptive map.

        The inputs are made anew for ``size`` bytes at a time, as those of a whole lesson fill hundreds of megabytes.
        """
        codes, hashes, _ = contexts(found)

        def steps(size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for start in range(0, len(codes), size):
                for bit, slot in bits(codes[start:start + size], hashes[:, start:start + size]):
                    yield bit, *self.inputs(bit, slot)

        for bit, x, gate in steps(size):
            error = bit - squash(self.mixed(x, gate))
            steepest = np.stack([np.bincount(gate, change, GATES) for change in x * error], axis=1)
            self.weights += rate * steepest / np.sqrt(np.maximum(np.bincount(gate, minlength=GATES), 1))[:, None]
        ones, all_bits = np.zeros(STEPS), np.zeros(STEPS)
        for bit, x, gate in steps(16 * size):
            at = self.step(self.mixed(x, gate))
            ones += np.bincount(at, bit, STEPS)
            all_bits += np.bincount(at, minlength=STEPS)
        self.corrected = (ones + 4 * self.corrected) / (all_bits + 4)

    def mixed(self, x: Iterable[np.ndarray], gate: np.ndarray) -> np.ndarray:
        """The stretched estimate of every bit."""
        return sum(weights.take(gate) * own for weights, own in zip(self.weights.T.copy(), x))

    @staticmethod
    def step(estimate: np.ndarray) -> np.ndarray:
        """Where a stretched estimate lies on the adaptive map."""
        return np.rint((np.clip(estimate, -8, 8) + 8) * (STEPS - 1) / 16).astype(int)

    def log10(self, found: list[bytes]) -> np.ndarray:
        """log10 probability of spelling each word and its blank."""
        if not found:
            return np.zeros(0)
        codes, hashes, lengths = contexts(found)
        total = np.zeros(len(codes))
        inputs, third, fourth = self.tables()
        for bit, slot in bits(codes, hashes):
            gate = np.minimum(third[slot[3]] + fourth[slot[4]], GATES - 1)
            estimate = self.mixed((known.take(k) for known, k in zip(inputs, slot)), gate)
            p = (squash(estimate) + self.corrected[self.step(estimate)]) / 2
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return np.add.reduceat(total, np.cumsum(lengths) - lengths)


def numbered(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct tokens (the end, an empty word, is number 0), the texts' tokens by number, and tokens per text."""
    place: defaultdict[bytes, int] = defaultdict(numbers().__next__)
    place[b""]
    found = [np.zeros(0, np.int64)]
    for text in texts:  # words stay objects for one text at a time
        tokens = [*words(text), b""]
        found.append(np.fromiter(map(place.__getitem__, tokens), np.int64, len(tokens)))
    return list(place), np.concatenate(found), np.fromiter(map(len, found[1:]), np.int64, len(found) - 1)


def by_hash(known: list[bytes], ids: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words in the order of their hashes, the tokens by their new numbers, and the hashes."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    order = np.argsort(hashes, kind="stable")
    place = np.empty(len(known), np.int64)
    place[order] = np.arange(len(known))
    return [known[k] for k in order], place[ids], hashes[order]


def pairs(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it. The first word follows an end, which is also the last token."""
    mixed = (hashes[np.roll(ids, 1)] * np.uint64(0x9E3779B97F4A7C15) + hashes[ids]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed >> np.uint64(64 - PAIR_BITS)


def spans(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Ranges that occur among sorted hashes of ``PAIR_BITS`` bits, and where each starts and ends."""
    part = (hashes * np.uint64(ranges)) >> np.uint64(PAIR_BITS)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(1 << 63)))
    return part[starts], list(zip(starts, [*starts[1:], len(hashes)]))


def to_bytes(values: np.ndarray, width: int = 8) -> bytes:
    """Small numbers by place value, so that their leading zeros lie together and compress away."""
    return values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def from_bytes(data: bytes, width: int = 8) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def some_columns(schema: pa.Schema, chunk: int, **columns: Iterable) -> pa.RecordBatch:
    """Rows of a chunk with the given columns; the others are null."""
    given = {name: pa.array(values, schema.field(name).type) for name, values in columns.items()}
    rows = len(next(iter(given.values())))
    given["chunk"] = pa.array([chunk] * rows, pa.int64())
    return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)


def add_words(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a range's messages, their counts, every sent word's place among them, and where messages end."""
    sent = [x.split(b" ") for x in table.column("words").to_pylist()]
    coded = pa.array([word for message in sent for word in message], pa.binary()).dictionary_encode()
    at = coded.indices.to_numpy()
    counts = np.concatenate([from_bytes(x) for x in table.column("counts").to_pylist()])
    return coded.dictionary, np.bincount(at, counts, len(coded.dictionary)), at, np.cumsum([len(x) for x in sent])


def count_pairs(messages: DataFrame) -> DataFrame:
    """Totals of the pairs in ``chunk, part, hashes, counts``, as ``chunk, part, totals`` in the same order."""

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        hashes = [np.cumsum(from_bytes(x)) for x in table.column("hashes").to_pylist()]
        counts = np.concatenate([from_bytes(x) for x in table.column("counts").to_pylist()])
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(at, counts)[at].astype(np.uint64)
        cut = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
        yield pa.RecordBatch.from_arrays([table.column("chunk").combine_chunks(), table.column("part").combine_chunks(),
                                          pa.array(map(to_bytes, cut), pa.binary())], ["chunk", "part", "totals"])

    return messages.groupBy("part").applyInArrow(add, "chunk bigint, part bigint, totals binary")


def with_own_words(ids: np.ndarray, model: np.ndarray) -> float:
    """log10 probability of a text from its words' numbers and their log10 probabilities.

    Every degree of trust mixes the model with the frequency of the word in the text so far; the
    text's probability is the mean over the degrees, which follows the best of them.
    """
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order], prepend=-1))
    earlier = np.empty(len(ids))
    earlier[order] = np.arange(len(ids)) - np.repeat(first, np.diff(first, append=len(ids)))
    own = earlier / np.maximum(np.arange(len(ids)), 1)
    p = 10.0 ** model
    totals = np.array([np.log10(np.maximum((1 - t) * p + t * own, 1e-300)).sum() for t in OWN])
    return float(totals.max() + np.log10(np.mean(10.0 ** (totals - totals.max()))))


def train(vocabulary: DataFrame) -> Speller:
    """A speller from ``word, n``: every word with ``n > 0`` counts once.

    Tasks send their counters in parts; what reaches the driver is the sum, of fixed size. The mixer
    then learns from all words too: a hash deals them into lessons, each lesson is learnt by itself, and
    the mixer is the mean over the lessons, weighted by their words.
    """
    shape = len(LOOK_BACK), 2, SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.float32)
        for batch in batches:
            found = batch.column(0).to_pylist()
            for start in range(0, len(found), BATCH_WORDS):
                codes, hashes, _ = contexts(found[start:start + BATCH_WORDS])
                for bit, slot in bits(codes, hashes):
                    for k in range(len(LOOK_BACK)):
                        for b in (0, 1):
                            counts[k, b] += np.bincount(slot[k][bit == b], minlength=SLOTS)
        parts = counts.reshape(-1, PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[k].tobytes() for k in used], pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART, np.float32)
        for batch in batches:
            for x in batch.column("counts").to_pylist():
                total += np.frombuffer(x, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    known = vocabulary.where("n > 0 AND word <> X''").select("word")
    schema = "part bigint, counts binary"
    sums = known.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = np.zeros(shape, np.float32).reshape(-1, PART)
    for r in sums:
        counts[r.part] = np.frombuffer(r.counts, np.float32)
    speller = Speller(counts.reshape(shape))

    sent = vocabulary.sparkSession.sparkContext.broadcast(speller)

    def taught(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((row for batch in batches for row in zip(batch.column("place").to_pylist(), batch.column("word").to_pylist())))
        learner = Speller(sent.value.counts)
        learner.learn([word for _, word in found])
        learnt = np.concatenate([learner.weights.ravel(), learner.corrected]) * len(found)
        yield pa.RecordBatch.from_pydict({"words": [len(found)], "place": [np.arange(len(learnt))], "learnt": [learnt]})

    lessons = -(-known.count() // MIXER_WORDS)
    if lessons:
        place = F.xxhash64("word")
        dealt = known.select("word", place.alias("place"), F.pmod(place, F.lit(lessons)).alias("lesson"))
        learnt = dealt.groupBy("lesson").applyInArrow(taught, "words bigint, place array<bigint>, learnt array<double>")
        # a few hundred sums, however many lessons there are
        sums = learnt.select("words", F.arrays_zip("place", "learnt").alias("x")).select("words", F.inline("x")).groupBy("place").agg(
            (F.sum("learnt") / F.sum("words")).alias("mean")).orderBy("place").collect()
        mean = np.array([r["mean"] for r in sums])
        size = speller.weights.size
        speller = Speller(speller.counts, mean[:size].reshape(speller.weights.shape), mean[size:])
    return speller


def score(docs: DataFrame, in_training: Column) -> DataFrame:
    """Scores of all documents under a model of those that ``in_training`` selects.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies),
    ``score`` (under the model) and ``bits_per_byte``. A null or empty text is its end alone.
    Repeated rows are scored each. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(size // CHUNK_CHARACTERS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    pieces = pa.schema([("chunk", pa.int64()), ("doc_id", id_type), ("size", pa.int64()), ("tokens", pa.binary()),
                        ("part", pa.int64()), ("words", pa.binary()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def cut(chunk: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        """A chunk's texts as word numbers, and its distinct words and pairs by range of their hash."""
        known, ids, lengths = numbered(text.as_py() for text in table.column("text"))
        known, ids, hashes = by_hash(known, ids)
        ends = np.cumsum(lengths)
        sizes = np.cumsum(np.fromiter(map(len, known), np.int64, len(known))[ids])[ends - 1]
        yield some_columns(pieces, chunk, doc_id=table.column("doc_id").combine_chunks(), size=np.diff(sizes, prepend=0),
                           tokens=[to_bytes(ids[end - length:end], 4) for end, length in zip(ends, lengths)])
        learnt = np.repeat(table.column("training").to_numpy(), lengths)
        n = np.bincount(ids, learnt, len(known))
        part, cuts = spans(hashes >> np.uint64(64 - PAIR_BITS), ranges)
        yield some_columns(pieces, chunk, part=part, words=[b" ".join(known[i:j]) for i, j in cuts],
                           counts=[to_bytes(n[i:j]) for i, j in cuts])
        del known
        followed, at = np.unique(pairs(hashes, ids), return_inverse=True)
        n = np.bincount(at, learnt, len(followed))
        part, cuts = spans(followed, ranges)
        yield some_columns(pieces, chunk, part=part, counts=[to_bytes(n[i:j]) for i, j in cuts],
                           hashes=[to_bytes(np.diff(followed[i:j], prepend=np.uint64(0))) for i, j in cuts])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, characters = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            # a batch may hold several chunks
            last = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = last[start - 1] if start else 0
                end = min(int(np.searchsorted(last, before + CHUNK_CHARACTERS - characters)) + 1, batch.num_rows)
                waiting.append(batch.slice(start, end - start))
                characters += int(last[end - 1] - before)
                start = end
                if characters >= CHUNK_CHARACTERS:
                    yield from cut(chunk, pa.Table.from_batches(waiting))
                    chunk, waiting, characters = chunk + 1, [], 0
        if sum(batch.num_rows for batch in waiting):
            yield from cut(chunk, pa.Table.from_batches(waiting))

    counted = stored(docs.select("doc_id", "text", F.coalesce(in_training, F.lit(False)).alias("training")).mapInArrow(
        count, f"chunk bigint, doc_id {kind}, size bigint, tokens binary, "
               "part bigint, words binary, hashes binary, counts binary"), "chunks")
    texts = counted.where("tokens IS NOT NULL").select(F.col("chunk").alias("in_chunk"), "doc_id", "size", "tokens")
    used = counted.where("words IS NOT NULL").select("chunk", "part", "words", "counts")
    followers = count_pairs(counted.where("hashes IS NOT NULL").select("chunk", "part", "hashes", "counts"))

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, _, _ = add_words(pa.Table.from_batches(batches))
        yield pa.RecordBatch.from_arrays([known, pa.array(n.astype(np.int64))], ["word", "n"])

    vocabulary = stored(used.groupBy("part").applyInArrow(total, "word binary, n bigint"), "vocabulary")
    tokens, kinds, once = vocabulary.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    tokens = tokens or 0
    novel = min(max((once + 1) / (tokens + 2), 1e-4), 0.9) if tokens else 1.0
    speller = spark.sparkContext.broadcast(train(vocabulary))

    def spell(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a range knows of each chunk's words: their hashes, counts and log10 probabilities."""
        table = pa.Table.from_batches(batches)
        known, n, at, ends = add_words(table)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(word.as_py()) for word in known), np.uint64, len(known))
        spelled = np.concatenate([speller.value.log10(known.slice(start, BATCH_WORDS).to_pylist())
                                  for start in range(0, len(known), BATCH_WORDS)])
        p = novel * 10.0 ** spelled + (1 - novel) * n / max(tokens, 1)
        model = np.log10(np.maximum(p, 1e-300)).astype(np.float32)
        cuts = np.split(at, ends[:-1])
        yield pa.RecordBatch.from_arrays(
            [table.column("chunk").combine_chunks(), table.column("part").combine_chunks(),
             pa.array([to_bytes(np.diff(hashes[cut], prepend=np.uint64(0))) for cut in cuts], pa.binary()),
             pa.array([to_bytes(n[cut]) for cut in cuts], pa.binary()),
             pa.array([model[cut].tobytes() for cut in cuts], pa.binary())], ["chunk", "part", "hashes", "counts", "model"])

    dictionary = used.groupBy("part").applyInArrow(
        spell, "chunk bigint, part bigint, hashes binary, counts binary, model binary").unionByName(followers, allowMissingColumns=True)
    schema = pa.schema([("doc_id", id_type), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])

    def sum_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        followers = known.filter(pc.is_valid(known.column("totals"))).sort_by("part").column("totals").to_pylist()
        known = known.filter(pc.is_valid(known.column("model"))).sort_by("part")
        hashes = np.concatenate([np.cumsum(from_bytes(x)) for x in known.column("hashes").to_pylist()])
        n = np.concatenate([from_bytes(x) for x in known.column("counts").to_pylist()]).astype(float)
        model = np.concatenate([np.frombuffer(x, np.float32) for x in known.column("model").to_pylist()]).astype(float)
        found = [from_bytes(x, 4) for x in texts.column("tokens").to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.concatenate(found).astype(np.int64)
        base = np.log10((n + 1) / (tokens + kinds + 1))
        # The same texts give the same distinct pairs, so the totals of all ranges line up with them.
        _, at = np.unique(pairs(hashes, ids), return_inverse=True)
        followed = np.concatenate([np.zeros(0), *map(from_bytes, followers)])[at]
        before = n[np.roll(ids, 1)]
        trust = before ** NOVELTY
        seen = before > 0
        predicted = model[ids]
        predicted[seen] = np.log10((followed[seen] + trust[seen] * 10.0 ** predicted[seen]) / (before[seen] + trust[seen]))
        rows = []
        for doc, size, end, length in zip(texts.column("doc_id").to_pylist(), texts.column("size").to_pylist(), np.cumsum(lengths), lengths):
            here = slice(end - length, end)
            at = ids[here]
            total = with_own_words(at, predicted[here])
            rows.append((doc, length, int((n[at] > 0).sum()), tokens, float(base[at].sum()), total, -total / np.log10(2) / (size + length)))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, schema)], schema=schema)

    return texts.groupBy("in_chunk").cogroup(dictionary.groupBy("chunk")).applyInArrow(
        sum_up, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double")
