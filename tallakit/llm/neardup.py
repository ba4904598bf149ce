"""Near-duplicate groups by SuperMinHash signatures, banding, verification and union-find.

1. Every text becomes the set of its word shingles, a SuperMinHash signature and band keys.
2. Texts with equal sets are one class, whatever their number; one text stands for it.
3. Classes that share a band key are candidates. In a shared bucket everyone is compared with a few
   pivots, not with everyone.
4. Members of buckets that this leaves in several groups, such as texts around one common passage,
   are dealt anew by their rarest shingles: two texts similar enough always share one of those. What
   comes after it in the order of rareness bounds their similarity, which rules out texts that have
   only a passage in common. These buckets get more pivots from pass to pass, up to all members, so
   no link between groups is missed.
5. Candidates that the signatures don't rule out are confirmed on the full shingle sets.
6. Links are contracted to groups; the smallest id of a group names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallakit.llm.common import stored, whole_row, words

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: 42 bands of 6 ranks: two texts at similarity 0.8 share no band once in 350,000 pairs.
ROWS, BANDS = 6, 42
RANKS = ROWS * BANDS
#: Estimates this far below the similarity asked for rule a pair out: over six standard deviations.
SLACK = 0.16
#: Pivots expected per bucket in the first pass; each further pass has eight times as many.
PIVOTS = 4
#: Places of the table that counts shingles by their hash, a bound on its size.
SLOTS = 1 << 20
#: Shingles whose signatures are computed together, a bound on memory.
CHUNK = 60_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads them evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; of all words, if there are fewer."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * ODD + hashes[k:len(hashes) - size + 1 + k])
    return np.unique(total)


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, ranks: int = RANKS) -> np.ndarray:
    """SuperMinHash signatures of ``sets`` sets; ``owner`` says to which set an element belongs.

    Every element deals its ranks to the places of the signature in its own random order, level by
    level. A set is done as soon as no later level can lower any of its places.
    """
    smallest = np.full(sets * ranks, np.iinfo(np.uint32).max, np.uint32)
    order = np.broadcast_to(np.arange(ranks, dtype=np.uint8), (len(elements), ranks)).copy()
    row = np.arange(len(elements))
    seeds = np.arange(1, ranks + 1, dtype=np.uint64) * ODD
    for level in range(ranks):
        draw = mixed(elements + seeds[level])
        swap = level + ((draw >> np.uint64(32)) % np.uint64(ranks - level)).astype(np.int64)
        place = order[row, swap]
        order[row, swap] = order[row, level]
        order[row, level] = place
        value = np.uint32(level << 24) | (draw & np.uint64(0xFFFFFF)).astype(np.uint32)
        np.minimum.at(smallest, owner * ranks + place, value)
        done = (smallest.reshape(sets, ranks).max(axis=1) >> np.uint32(24)) <= level
        if (going := ~done[owner]).all():
            continue
        elements, owner, order = elements[going], owner[going], order[going]
        row = np.arange(len(elements))
        if not len(elements):
            break
    return smallest.reshape(sets, ranks)


def described(docs: DataFrame, size: int) -> DataFrame:
    """Per document: node (its id, spread evenly), set size, set key, band keys and a short signature."""
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            first = 0
            while first < len(ids):
                sets, total = [], 0
                while first + len(sets) < len(ids) and total < CHUNK:
                    sets.append(shingles(texts[first + len(sets)].as_py(), size))
                    total += len(sets[-1])
                lengths = np.array([len(s) for s in sets])
                signature = signatures(np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths), len(sets))
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mixed(bands * ODD + signature[:, k::ROWS].astype(np.uint64) + np.arange(BANDS, dtype=np.uint64))
                some = lengths > 0
                here = ids[first:first + len(sets)].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(here), pa.array(mixed(here.view(np.uint64)).view(np.int64)), pa.array(lengths.astype(np.int64)),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([b if ok else [] for b, ok in zip(bands.view(np.int64), some)], pa.list_(pa.int64())),
                    pa.array([s.astype(np.uint8).tobytes() for s in signature], pa.binary())], schema=schema)
                first += len(sets)

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, node bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch binary")


def likely(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs whose short signatures agree in at least the share ``least`` of their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, RANKS) for k in (2, 3))
                yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= least))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def confirmed(pairs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets are similar enough, from their texts."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, right = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for b, left_text, right_text in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if b != known:
                    known, right = b, shingles(right_text, size)
                left = shingles(left_text, size)
                common = len(left) + len(right) - len(np.union1d(left, right))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def rarest(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """``node, length, bucket, most``: the rarest shingles of every text, enough for similar texts to share one.

    Sets at this similarity have all but a share of ``1 - similarity`` in common. So in any order of all
    shingles, the first ones of both, one more than that share, overlap. The order here is by count.
    If a shingle is the first that two sets share, they share no more than what either has from there on,
    so a partner has at most ``most`` shingles.
    """
    percent = round(100 * similarity)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), size) % np.uint64(SLOTS) for text in batch.column(1)]
            slots, n = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(n.astype(np.int64))], ["slot", "n"])

    counts = texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counts["slot"].to_numpy()] = counts["n"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, most = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            lengths = []
            for text in batch.column(1):
                own = shingles(text.as_py(), size)
                enough = len(own) - (percent * len(own) + 99) // 100 + 1
                chosen.append(own[np.lexsort((own, often[own % np.uint64(SLOTS)]))[:enough]])
                most.append((100 + percent) * (len(own) - np.arange(enough)) // percent - len(own))
                lengths.append(len(own))
            times = [len(c) for c in chosen[1:]]
            columns = (np.repeat(batch.column(0).to_numpy(), times), np.repeat(np.array(lengths, np.int64), times),
                       np.concatenate(chosen).view(np.int64), np.concatenate(most))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "length", "bucket", "most"])

    dealt = texts.mapInArrow(run, "node bigint, length bigint, bucket bigint, most bigint")
    shortest = dealt.groupBy("bucket").agg(F.min("length").alias("least"))
    return dealt.join(shortest, "bucket").where("most >= least").drop("least")


def shared(members: DataFrame) -> DataFrame:
    """The buckets with more than one member, with their ``size``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets whose members are in several groups, with the group of each member."""
    members = buckets.drop("group").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    split = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return members.join(split.select("bucket"), "bucket")


def grouped(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of the links: union-find by contraction.

    Every node is hooked to its smallest neighbour, and the links are redrawn between the hooks
    until none is left. Node numbers are random, so chains are short.
    """
    edges, hooks = links, []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("b"))
        hook = stored(smallest.select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "group-hooks")
        hooks.append(hook)
        edges = (edges.join(hook, edges.a == hook.node).select(F.col("to").alias("a"), "b")
                 .join(hook, F.col("b") == hook.node).select("a", F.col("to").alias("b")).where("a <> b").distinct())
        edges = stored(edges, "group-links")
    if not hooks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    found = hooks[0].select("node", F.col("to").alias("group"))
    for hook in hooks[1:]:
        step = hook.select(F.col("node").alias("group"), "to")
        found = found.join(step, "group", "left").select("node", F.coalesce("to", "group").alias("group"))
    return stored(found, "groups")


def near_duplicates(docs: DataFrame, *, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when the Jaccard similarity of their shingle sets reaches ``similarity``;
    ``component_id`` is the smallest id of the documents reachable over links, itself included.
    Null and empty texts have no shingles and are linked with nothing. Repeated rows are returned
    each; rows without an id are left out. An empty table gives no rows. Other columns are ignored.
    """
    every = stored(described(docs, shingle_words), "shingle-sets")
    filled = every.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    members = stored(filled.select("doc_id", "node", "n_shingles", "set_key").join(classes, "set_key"), "text-classes")
    first = members.where("doc_id = first_id").select("doc_id", "set_key")
    heads = stored(filled.join(first, ["doc_id", "set_key"], "left_semi").dropDuplicates(["doc_id", "set_key"]).select(
        "doc_id", "node", F.col("n_shingles").alias("length"), "bands", "sketch"), "class-signatures")

    # sets of very different lengths can't be similar
    longest = F.floor(100 * F.col("length") / round(100 * similarity)).alias("most")
    exploded = heads.select("node", "length", F.explode("bands").alias("bucket"), longest)
    buckets = stored(shared(exploded), "shared-buckets")
    nodes = buckets.select("node").distinct()
    texts = stored(heads.select("node", "doc_id", "sketch").join(nodes, "node", "left_semi"), "candidates")
    source = docs.select(F.col("doc_id").cast("long"), "text")
    bodies = source.join(texts.select("node", "doc_id"), "doc_id").withColumn("same", F.xxhash64("text"))
    bodies = stored(bodies.dropDuplicates(["doc_id", "same"]).select("node", "text"), "candidate-texts")
    links, groups, tested, pivots, by_band = None, None, 0, PIVOTS, True
    while not buckets.isEmpty():
        # node numbers are spread evenly, so this share of a bucket's members is about `pivots`
        place = (F.col("node") / 2.0**64 + 0.5) * F.col("size")
        chosen = buckets.where((place >= tested) & (place < pivots)).select(
            "bucket", F.col("node").alias("b"), F.col("length").alias("length_b"), F.col("most").alias("most_b"),
            *([F.col("group").alias("of_b")] if groups else []))
        pairs = buckets.join(chosen, "bucket").where("length <= most_b AND length_b <= most").where(
            "group <> of_b" if groups else "node <> b")
        pairs = pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
        sides = [texts.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
        candidates = stored(likely(pairs.join(sides[0], "a").join(sides[1], "b").select(
            "a", "b", "sketch_a", "sketch_b"), similarity - SLACK), "candidate-pairs")
        sides = [bodies.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
        fresh = confirmed(candidates.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b"),
                          shingle_words, similarity)
        links = stored(fresh if links is None else links.union(fresh), "links")
        groups = grouped(links)
        buckets = stored(unsettled(buckets.where(F.col("size") > pivots), groups), "open-buckets")
        tested, pivots = pivots, 8 * pivots
        if by_band and not buckets.isEmpty():
            remaining = stored(bodies.join(buckets.select("node").distinct(), "node", "left_semi"), "open-texts")
            again = stored(shared(rarest(remaining, shingle_words, similarity)), "rare-shingles")
            buckets = stored(unsettled(again, groups), "open-buckets")
            tested, pivots = 0, PIVOTS
        by_band = False

    # texts with the same set share a class; linked classes share a group
    of_class = members.where("doc_id = first_id").select("first_id", "node").distinct()
    if groups is not None:
        of_class = of_class.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    else:
        of_class = of_class.withColumn("group", F.col("node"))
    names = of_class.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = of_class.join(names, "group").select("first_id", "component_id")
    found = members.join(named, "first_id").select("doc_id", "n_shingles", "component_id")
    return found.union(every.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id, without an id only if none has one.

    A document is known by its id and text together. So rows that repeat both are one document, rows that
    share only the id are several, and rows without an id are grouped like all others.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), whole_row(docs))
    ids = stored(docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id").groupBy("key").agg(F.min("doc_id").alias("id")), "document-keys")
    groups = near_duplicates(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), **options)
    order = F.struct(F.col("id").isNull().alias("without"), "id", "key")
    first = groups.withColumnRenamed("doc_id", "key").join(ids, "key").groupBy("component_id").agg(F.min(order).alias("first"))
    chosen = stored(first.select("first.key"), "chosen-documents")
    # whole rows move once, to the key that decides on them
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(chosen, "key").withColumn("copy", copy).where("copy = 1").select("row.*")
