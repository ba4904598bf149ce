"""Remove passages that occur elsewhere too, found with suffix automata.

Every window of consecutive words has an anchor: the short word sequence in it with the smallest hash.
Equal windows have equal anchors at the same place, so a window can recur only where its anchor does.

1. Consecutive windows with one anchor form a piece. Pieces whose anchor occurs once are unique.
2. Equal pieces are counted as one; a piece that occurs twice is repeated from end to end.
3. Pieces that differ but share an anchor, such as the edges of a common passage, go to the shard of that
   anchor. There they are streamed through a suffix automaton of the others: the matching statistics, the
   longest match that ends at each word, tell which windows recur.
4. An anchor with very many pieces isn't left to one task: its pieces are cut into single windows, which
   need only be counted.
5. Every document loses the words of its repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallakit.llm.common import stored
from tallakit.llm.neardup import ODD, mixed

WINDOW = 35
#: Occurrences of an anchor up to which one task compares its pieces.
CROWD = 2000
#: Parts over which a key is spread that very many rows may share.
SPREAD = 8


class SuffixAutomaton:
    """All word sequences that occur in the texts added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of the sequence that ends in ``word`` after ``state``, apart from longer ones."""
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(length, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[int]) -> Iterator[int]:
        """Per word, the length of the longest sequence ending there that occurs in a text."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def repeated_windows(references: list[list[int]], pieces: list[list[int]], window: int) -> list[np.ndarray]:
    """For each of ``pieces``, the starts of its windows that occur in a reference or in another piece."""
    found = [np.zeros(len(p), bool) for p in pieces]
    for order, others in ((range(len(pieces)), references), (range(len(pieces) - 1, -1, -1), [])):
        automaton = SuffixAutomaton()
        for words in others:
            automaton.add(words)
        for k in order:
            found[k] |= np.fromiter(automaton.matches(pieces[k]), np.int64, len(pieces[k])) >= window
            automaton.add(pieces[k])
    return [np.flatnonzero(ends) - window + 1 for ends in found]


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` consecutive values, the first of equal ones."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pieces_of(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, start, windows`` of every piece: runs of consecutive windows with one anchor."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    gram, size = hashes, 1
    while 4 * size <= window:  # sequences of a power of two of words, about half a window
        gram, size = mixed(gram[:-size] * ODD + gram[size:]), 2 * size
    at = leftmost_minimum(gram, window - size + 1)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    return gram[at[start]].view(np.int64), start, np.diff(start, append=len(at))


def keyed(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text``: documents known by id and text together."""
    text = F.coalesce("text", F.lit(""))
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), text)
    return docs.select(F.unhex(F.md5(named.cast("binary"))).alias("key"), "doc_id", text.alias("text"))


def pieces(texts: DataFrame, window: int) -> DataFrame:
    """``key, start, windows, anchor, piece`` for every piece of every document; ``piece`` stands for its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, digests = [], [], []
            for k, text in enumerate(batch.column(1)):
                hashes = word_hashes(text.as_py())
                anchor, start, windows = pieces_of(hashes, window)
                found.append((start, windows, anchor))
                owners.append(np.full(len(start), k))
                digests += [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in zip(start.tolist(), (start + windows + window - 1).tolist())]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(owners))), *[pa.array(np.concatenate(c)) for c in zip(*found)],
                                                  pa.array(digests, pa.binary())], ["key", "start", "windows", "anchor", "piece"])

    return texts.select("key", "text").mapInArrow(run, "key binary, start bigint, windows bigint, anchor bigint, piece binary")


def looked_up(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Rows with the columns that ``table`` has for their key, which very many rows may share."""
    parts = table.withColumn("part", F.explode(F.array(*map(F.lit, range(SPREAD)))))
    return rows.withColumn("part", F.pmod(F.xxhash64("key", "start"), F.lit(SPREAD)).cast("int")).join(parts, [*keys, "part"]).drop("part")


def with_lists(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Texts with the ``rows`` of their key as a list, no longer than the text."""
    columns = [c for c in rows.columns if c != "key"]
    return texts.join(rows.groupBy("key").agg(F.collect_set(F.struct(*columns)).alias("rows")), "key", how)


def contents(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The ``wanted`` pieces with their word hashes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                hashes, rows = word_hashes(batch.column(1)[k].as_py()), batch.column(2)[k].values
                start, windows = (rows.field(c).to_numpy() for c in ("start", "windows"))
                words = [hashes[a:b].tobytes() for a, b in zip(start.tolist(), (start + windows + window - 1).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[k].as_py()] * len(start), pa.binary()), rows.field("start"), rows.field("anchor"),
                                                  rows.field("n"), rows.field("total"), pa.array(words, pa.binary())], ["key", "start", "anchor", "n", "total", "words"])

    return with_lists(texts.select("key", "text"), wanted.select("key", "start", "windows", "anchor", "n", "total"), "inner").mapInArrow(
        run, "key binary, start bigint, anchor bigint, n bigint, total bigint, words binary")


def matched(found: DataFrame, window: int) -> DataFrame:
    """``key, start, windows``: repeated windows of pieces that occur once, by the automata of their anchors."""
    def decided(group: list[dict]) -> Iterator[tuple[bytes, int, int]]:
        words = [np.frombuffer(r["words"], np.uint64).tolist() for r in group]
        single = [k for k, r in enumerate(group) if r["n"] == 1]
        references = [w for w, r in zip(words, group) if r["n"] > 1]
        for k, starts in zip(single, repeated_windows(references, [words[k] for k in single], window)):
            for start in starts.tolist():
                yield group[k]["key"], group[k]["start"] + start, 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if group and group[0]["anchor"] != row["anchor"]:
                    rows += decided(group)
                    group = []
                group.append(row)
            yield spans(rows)
        yield spans(list(decided(group)))

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["key", "start", "windows"])

    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "key binary, start bigint, windows bigint")


def counted(found: DataFrame, window: int) -> DataFrame:
    """``key, start, windows``: repeated windows of pieces, by counting every window of theirs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, start, digests = [], [], []
            for k, (first, words) in enumerate(zip(batch.column("start").to_pylist(), batch.column("words").to_pylist())):
                windows = len(words) // 8 - window + 1
                owner += [k] * windows
                start += range(first, first + windows)
                digests += [xxhash.xxh3_128_digest(words[8 * i:8 * (i + window)]) for i in range(windows)]
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key").take(owner), pa.array(start, pa.int64()), batch.column("n").take(owner),
                                              pa.array(digests, pa.binary())], ["key", "start", "n", "content"])

    windows = stored(found.mapInArrow(run, "key binary, start bigint, n bigint, content binary"), "crowded-windows")
    repeated = windows.groupBy("content").agg(F.sum("n").alias("times")).where("times > 1").select("content")
    return looked_up(windows.where("n = 1"), repeated, "content").select("key", "start", F.lit(1).cast("long").alias("windows"))


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key, start, windows``: runs of windows in the ``keyed`` texts whose words also start elsewhere."""
    every = stored(pieces(texts, window), "pieces")
    anchors = every.groupBy("anchor").agg(F.count("*").alias("total")).where("total > 1")
    shared = stored(looked_up(every, anchors, "anchor").withColumn("place", F.xxhash64("key", "start")), "shared-pieces")
    kinds = shared.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min("place").alias("chosen"))
    known = stored(looked_up(shared, kinds, "anchor", "piece"), "counted-pieces")
    # one piece of each kind goes to the automata, unless all pieces of its anchor are equal
    found = stored(contents(texts, known.where("n < total AND place = chosen"), window), "piece-words")
    return (known.where("n > 1").select("key", "start", "windows")
            .union(matched(found.where(F.col("total") <= CROWD), window)).union(counted(found.where(F.col("total") > CROWD), window)))


def without_repeats(docs: DataFrame, *, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document without the passages that also occur elsewhere.

    A word goes if one of the windows of ``window`` consecutive words that cover it also starts at another
    place of any document, the same one included. All windows are judged on the texts as they come. ``text``
    is what is left, joined by single spaces.

    A null text is an empty one. Repeated rows are copies of each other, so both lose what fills a window.
    Rows without an id are treated like others. An empty table gives no rows. Other columns are ignored.
    """
    texts = keyed(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, left = [], [], []
            for text, rows in zip(batch.column(1), batch.column(2)):
                words = text.as_py().encode("utf-8", "replace").split()
                total.append(len(words))
                if rows.is_valid:
                    start, windows = (rows.values.field(c).to_numpy() for c in ("start", "windows"))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows + window - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    rows = with_lists(texts, repeated_spans(texts, window), "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "rows")
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, text string")
