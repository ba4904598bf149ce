"""Find and blank out secrets in texts, with column expressions only.

Known forms (assigned credentials, access keys, long hexadecimal strings) are found by pattern.
Any other long string is put to a battery of randomness tests for the encoding its characters
suggest: chi-squared uniformity of the alphabet, the number of runs of one character class, and
serial correlation. It is a secret if the battery doesn't tell it from a random key, and if
ordinary writing would hardly have these letters and changes of character class; the second test
controls the false-discovery rate over all long strings of the document.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallakit.functions.text import bound
from tallakit.llm.common import whole_row

#: Kind, pattern, and the group whose length must reach the minimum.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))
#: Whatever stands beside it: keys follow "=" and "." and precede "@".
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Encodings: what their strings look like, their alphabet, and the class of each of its characters.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef", "d" * 10 + "l" * 6),
    ("^[0-9A-F]+$", "0123456789ABCDEF", "d" * 10 + "u" * 6),
    ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "u" * 26),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", "l" * 26),
    ("^[2-7A-Z]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ", "d" * 6 + "u" * 26),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "d" * 10 + "u" * 26),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", "d" * 10 + "l" * 26),
    ("", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", "d" * 10 + "u" * 26 + "l" * 26 + "s" * 4),
)
#: A random key fails the battery this often.
REJECT_LEVEL = 0.001
#: Expected share of ordinary strings among the random ones found.
DISCOVERY_RATE = 0.001
#: How often ordinary writing changes character class from one character to the next.
CLASS_CHANGE = 0.12
#: Letters a to z in a thousand of English, French, German and Spanish writing, roughly.
LETTERS = (84, 16, 32, 45, 140, 14, 19, 30, 68, 4, 6, 45, 28, 76, 61, 19, 6, 66, 74, 68, 40, 12, 11, 2, 8, 5)

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Characters per block when a text is cut up.
BLOCK = 4096


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers ``values``, all before it merged; 0 for the first.

    Appending copies an array, so blocks are scanned by themselves, from the merged blocks before them.
    """
    def scan(part: Column, first: Column) -> Column:
        every = F.aggregate(part, F.array(first), lambda s, v: F.concat(s, F.array(merge(F.element_at(s, -1), v))))
        return F.slice(every, F.lit(1), F.size(part))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), merge))
        return bound(scan(totals, F.lit(0)), lambda first: F.flatten(F.transform(blocks, lambda b, i: scan(b, F.get(first, i)))))

    width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    return bound(values, lambda v: bound(bound(width, lambda w: F.transform(
        F.sequence(F.lit(0), w - 1), lambda b: F.slice(v, b * w + 1, w))), joined))


def located(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` has ``least`` characters.

    The texts between matches give the positions, in code points.
    """
    def placed(gaps: Column, found: Column, values: Column) -> Column:
        def span(value: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(F.get(gaps, i))
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(value)).alias("end"), value.alias("value"))

        lengths = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        spans = bound(running(lengths, lambda a, b: a + b), lambda before: F.transform(found, lambda m, i: span(m, i, before)))
        return F.filter(spans, lambda s, i: F.length(F.get(values, i)) >= least)

    def extract(g: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(g))

    spans = bound(F.split(text, pattern, -1), lambda gaps: bound(extract(0), lambda found: bound(
        extract(group) if group else found, lambda values: placed(gaps, found, values))))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def encoding(value: Column) -> Column:
    """Alphabet, classes, its size, and how often two random characters are of one class.

    ``usual`` is the log of how much more often ordinary writing has a character than a random key.
    """
    def described(alphabet: str, classes: str) -> Column:
        same = sum((classes.count(c) / len(classes)) ** 2 for c in set(classes))
        size = len(classes) - classes.count("s")
        share = [0.1 if k == "d" else 1 / size if k == "s" else LETTERS[ord(c.lower()) - ord("a")] / sum(LETTERS)
                 for c, k in zip(alphabet, classes)]
        return F.struct(F.lit(alphabet).alias("alphabet"), F.lit(classes).alias("classes"),
                        F.lit(float(len(alphabet))).alias("size"), F.lit(same).alias("same"),
                        F.array(*[F.lit(log(p * size)) for p in share]).alias("usual"))

    return F.coalesce(*[F.when(value.rlike(pattern), described(*rest)) for pattern, *rest in ENCODINGS])


def measured(value: Column, code: Column) -> Column:
    """What the tests need: length, squared symbol counts, class changes and products of neighbours.

    ``usual`` is the log of how much likelier ordinary writing has these characters and changes than a
    random key. It leaves out separators, which paths and compound names are full of.
    """
    pairs = F.sequence(F.lit(0), F.length(value) - 2)
    counts = F.transform(F.split(code.alphabet, ""), lambda a: F.length(value) - F.length(F.replace(value, a, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    classes = F.call_function("translate", value, code.alphabet, code.classes)

    changes = bound(F.split(classes, ""), lambda k: F.size(F.filter(pairs, lambda i: F.get(k, i) != F.get(k, i + 1))))

    def step(k: Column, weights: Column, i: Column) -> Column:
        change = F.when(F.get(k, i) == F.get(k, i + 1), log(1 - CLASS_CHANGE)).otherwise(log(CLASS_CHANGE))
        return F.when((F.get(k, i) == "s") | (F.get(k, i + 1) == "s"), 0.0).otherwise(change + F.get(weights, i + 1))

    weights = F.transform(F.split(value, ""), lambda c: F.get(code.usual, F.call_function("instr", code.alphabet, c) - 1))
    usual = bound(F.split(classes, ""), lambda k: bound(weights, lambda w: F.aggregate(
        pairs, F.lit(0.0), lambda total, i: total + step(k, w, i))))
    ranks = F.transform(F.split(value, ""), lambda c: F.call_function("instr", code.alphabet, c) - (code.size + 1) / 2)
    products = bound(ranks, lambda v: F.aggregate(pairs, F.lit(0.0), lambda total, i: total + F.get(v, i) * F.get(v, i + 1)))
    return F.struct(F.length(value).cast("double").alias("length"), squares.alias("squares"),
                    changes.cast("double").alias("changes"), usual.alias("usual"), products.alias("products"))


def battery(m: Column, code: Column) -> Column:
    """Three times the smallest p-value of the tests for a random key."""
    free, steps = code.size - 1, m.length - 1
    # chi-squared of the symbol counts, by the Wilson-Hilferty cube root
    chi = F.greatest(m.squares * code.size / m.length - m.length, F.lit(0.0))
    uniform = upper_tail((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    # letters of one case have a single class, so no runs to count
    spread = F.sqrt(F.greatest(steps * code.same * (1 - code.same), F.lit(1e-9)))
    runs = upper_tail((steps * (1 - code.same) - m.changes) / spread)
    serial = 2 * upper_tail(F.abs(m.products) / (F.sqrt(steps) * (code.size * code.size - 1) / 12))
    return 3 * F.least(uniform, runs, serial)


def ordinary(m: Column) -> Column:
    """Bound on the chance that ordinary writing looks as much like a random key: their likelihood ratio."""
    return F.exp(F.least(m.usual, F.lit(0.0)))


def apart(spans: Column, known: Column) -> Column:
    """The spans that overlap no known one. They don't overlap each other, and their kind comes after the known kinds."""
    kind = KINDS.index("random")

    def free(every: Column, covered: Column) -> Column:
        def alone(s: Column, i: Column) -> Column:
            after = F.get(every, i + 1)
            return (s.kind == kind) & (F.get(covered, i) <= s.start) & (after.isNull() | (after.kind == kind) | (after.start >= s.end))

        return F.filter(every, alone)

    def ends(every: Column) -> Column:
        return running(F.transform(every, lambda s: F.when(s.kind == kind, 0).otherwise(s.end)), larger)

    return bound(F.sort_array(F.concat(known, spans)), lambda every: bound(ends(every), lambda covered: free(every, covered)))


def random_strings(text: Column, known: Column) -> Column:
    """Spans of the strings that pass the battery and the discovery control, outside known spans."""
    def score(value: Column, span: Column) -> Column:
        return bound(encoding(value), lambda code: bound(measured(value, code), lambda m: F.struct(
            ordinary(m).alias("p"), span.alias("span"), (battery(m, code) >= REJECT_LEVEL).alias("random"))))

    def discoveries(scored: Column) -> Column:
        # Benjamini-Hochberg: all strings up to the last rank k with p <= rate * k / n
        last = F.aggregate(F.sequence(F.lit(1), F.size(scored)), F.lit(0), lambda last, k: F.when(
            F.get(scored, k - 1).p <= DISCOVERY_RATE * k / F.size(scored), k).otherwise(last))
        return bound(last, lambda n: F.transform(F.filter(scored, lambda s, i: (i < n) & s.random), lambda s: s.span))

    def judged(spans: Column) -> Column:
        scored = F.transform(spans, lambda s: score(s.value, s))
        return F.when(F.size(spans) == 0, spans).otherwise(bound(F.sort_array(scored), discoveries))

    found = located(text, CANDIDATE, KINDS.index("random"))
    return bound(found, lambda spans: bound(F.when(F.size(spans) == 0, spans).otherwise(apart(spans, known)), judged))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), ``known`` and ``spans``: known forms alone, and with random strings.

    Spans are structs of start, end (exclusive, both in code points) and kind (an index into
    ``KINDS``), ordered by start, then kind. A null text counts as empty and has none.
    """
    def known(text: Column) -> Column:
        return F.sort_array(F.concat(*[
            located(text, pattern, kind, group, least) for kind, (_, pattern, group, least) in enumerate(PATTERNS)]))

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))

    def both(text: Column) -> Column:
        return bound(known(text), lambda k: F.struct(
            places(k).alias("known"), places(F.sort_array(F.concat(k, random_strings(text, k)))).alias("spans")))

    return docs.select(whole_row(docs), bound(F.coalesce("text", F.lit("")), both).alias("found")).select("row", "found.*")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; ``n_chars``, if there, follows the text.

    Overlapping secrets get one mark. Texts without a secret stay as they are, null and empty ones too.
    Repeated rows are treated alike; an empty table gives an empty result.
    """
    def piece(blocks: Column, start: Column, end: Column) -> Column:
        # a substring of the whole text would be searched for from its beginning each time
        first = F.floor(start / BLOCK).cast("int")
        some = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(some, start % BLOCK + 1, end - start)

    def blanked(text: Column, spans: Column) -> Column:
        def kept(blocks: Column, covered: Column) -> Column:
            gaps = F.transform(spans, lambda s, i: F.struct(F.get(covered, i).alias("start"), s.start.alias("end")))
            last = F.struct(F.array_max(F.transform(spans, lambda s: s.end)).alias("start"), F.length(text).alias("end"))
            apart = F.filter(F.concat(gaps, F.array(last)), lambda g: g.start <= g.end)
            return F.array_join(F.transform(apart, lambda g: piece(blocks, g.start, g.end)), mark)

        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        ends = F.transform(spans, lambda s: s.end)
        return bound(blocks, lambda b: bound(running(ends, larger), lambda covered: kept(b, covered)))

    found = find_secrets(docs).select("row", "spans")
    hit = F.size("spans") > 0
    text = F.when(hit, blanked(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    cleaned = found.select("row", hit.alias("hit"), text.alias("text"))
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("hit"), F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
