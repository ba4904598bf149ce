"""Quality rules: a decision list over text statistics, learned from labelled documents.

Statistics are native column expressions. Sequential covering learns the list: a rule is grown
condition by condition (a statistic at, above or below a threshold) for the label it predicts,
pruned on held-out rows, and the rows it covers leave before the next rule is grown. The list is
applied as one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallakit.functions.text import bound
from tallakit.llm.common import WORD, stored, whole_row

SPACE = r"[\x20\x09-\x0D]+"
#: Characters that running text hardly uses.
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: What the rules may test. All are shares or means, so a text's length alone decides nothing.
FEATURES = {
    "word_length": "word_chars / nullif(n_words, 0)",
    "symbol_share": "n_symbols / nullif(word_chars, 0)",
    "repeated_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "repeated_word_share": "n_repeat_words / nullif(n_words, 0)",
    "upper_share": "n_upper / nullif(word_chars, 0)",
    "mark_share": "n_marks / nullif(word_chars, 0)",
    "distinct_word_share": "n_distinct_words / nullif(n_words, 0)",
}
#: Thresholds tried per statistic, labelled rows learned from, and the limits of the list.
BINS = 100
MAX_LABELLED = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_COVER = 5
MIN_PRECISION = 0.85


def repeated_words(words: Column) -> Column:
    """Number of words in 5-word windows that occur at least twice in a text."""
    n = REPEAT_WINDOW

    def covered(starts: Column) -> Column:
        # each window adds its words up to the start of the next repeated one
        reach = F.transform(starts, lambda p, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - p, F.lit(n))))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    def repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(ordered, lambda s: F.filter(s, lambda x, i: (x.h == F.get(s, i + 1).h) | (
            (i > 0) & (x.h == F.get(s, F.greatest(i - 1, F.lit(0))).h))))
        starts = F.sort_array(F.transform(twice, lambda x: x.i))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(starts, covered))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))

    return bound(words, lambda w: F.when(F.size(w) <= n, 0).otherwise(bound(windows(w), repeats)))


def measured(text: Column) -> Column:
    """Struct of the counts of one text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = F.array_remove(F.split(text, SPACE), "")  # white space at an end leaves an empty word

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return F.struct(
        count(SYMBOLS).alias("n_symbols"), count(r"\p{Lu}").alias("n_upper"), count("[!?]").alias("n_marks"),
        bound(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        bound(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``row`` (the input row) and the counts of its text; a null text counts as empty."""
    counts = bound(F.coalesce("text", F.lit("")), measured).alias("m")
    return docs.select(whole_row(docs), counts).select(
        "row", "m.n_symbols", "m.n_upper", "m.n_marks", "m.lines.*", "m.words.*")


def base_failed() -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A statistic above (or not above) a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Per statistic, the midpoints between neighbouring quantiles of the labelled rows."""
    at = [k / BINS for k in range(BINS + 1)]
    found = rows.agg(*[F.percentile_approx(F.expr(e), at, 100 * BINS).alias(f) for f, e in FEATURES.items()]).first()
    cuts = {f: sorted(set(found[f] or [])) for f in FEATURES}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in cuts.items()}


def best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition that gains most for rejecting, and the number of good rows it still covers.

    One aggregate counts both labels per statistic and bin; sums over the bins give every threshold.
    """
    def cell(feature: str) -> Column:
        value, above = F.expr(FEATURES[feature]), F.array(*map(F.lit, cuts[feature]))
        number = F.when(value.isNotNull(), F.size(F.filter(above, lambda cut: value > cut)))
        return F.struct(F.lit(feature).alias("feature"), number.alias("bin"))

    bins = F.array(*[cell(f) for f in cuts if cuts[f]])
    counts = (rows.select("bad", F.explode(bins).alias("b")).where("b.bin IS NOT NULL").groupBy("b.feature", "b.bin")
              .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).orderBy("feature", "bin").collect())
    best, top, left = None, 0.0, 0
    for feature in cuts:
        cells = {r.bin: (r.bad, r.good) for r in counts if r.feature == feature}
        all_bad, all_good = (sum(c[k] for c in cells.values()) for k in (0, 1))
        low_bad = low_good = 0
        for k, cut in enumerate(cuts[feature]):
            bad, good = cells.get(k, (0, 0))
            low_bad, low_good = low_bad + bad, low_good + good
            for above, p, n in ((False, low_bad, low_good), (True, all_bad - low_bad, all_good - low_good)):
                if p:
                    gain = p * (math.log2(p / (p + n)) - math.log2(all_bad / (all_bad + all_good)))
                    if gain > top + 1e-9:
                        best, top, left = Condition(feature, above, cut), gain, n
    return best, left


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject documents, from ``text`` and ``bad`` (1 for a document to reject, else 0).

    A third of the rows is held out for pruning: a rule loses its last conditions as long as that
    doesn't lower its precision there, and is kept if it is precise enough.
    """
    counted = text_statistics(labelled).select("row.bad", F.pmod(F.xxhash64("row.doc_id"), F.lit(3)).alias("fold"), "*")
    rows = stored(counted.where(~base_failed()).drop("row"), "quality-statistics")
    cuts, rules = thresholds(rows), []
    if not any(cuts.values()):
        return rules
    grow = rows.where("fold > 0")
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition, good = best_condition(grow.where(covers(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        parts = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = rows.agg(*[F.struct(
            F.sum(F.when(covers(part) & (F.col("fold") == 0), F.col("bad"))).alias("held_bad"),
            F.sum((covers(part) & (F.col("fold") == 0)).cast("int")).alias("held"),
            F.sum(F.when(covers(part), F.col("bad"))).alias("bad"),
            F.sum(covers(part).cast("int")).alias("all")).alias(f"p{k}") for k, part in enumerate(parts)]).first()
        precision = [((s.held_bad or 0) + 1) / ((s.held or 0) + 2) for s in sums]
        chosen = max(range(len(parts)), key=lambda k: (precision[k], -k))
        if (sums[chosen].bad or 0) < max(MIN_COVER, MIN_PRECISION * (sums[chosen]["all"] or 0)):
            break
        rules.append(parts[chosen])
        rows, grow = (x.where(~covers(parts[chosen])) for x in (rows, grow))
    return rules


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, text, bad`` of at most ``limit`` documents with a quality label, drawn by a hash of the id."""
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``row``, its counts, ``base_failed``, ``rule`` (the first that rejects it, as text) and ``kept``.

    Documents with null or empty text fail the base rule. An empty table gives no rows, and without
    rules the base rule alone decides.
    """
    first = F.coalesce(*[F.when(covers(r), F.lit(" and ".join(map(str, r)))) for r in rules], F.lit(None).cast("string"))
    return (text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("rule", first)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
