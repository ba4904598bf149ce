"""Main text, language models, toxicity, mixing and packing."""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallakit.llm import html, language, mixing, packing, scoring, toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_main_text_leaves_out_other_parts_and_host_template(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title {0}</h1><p>Read this first</p>"
            "<p>Fish &amp;\n <b>chips</b> {0}<p>Second<br>line {0}<form>Name</form><section id=comments>I agree</section></article><footer>f</footer>")
    rows = [(k, "https://a.example/" + str(k), page.format(k), "x") for k in range(12)]
    rows += [(50, None, None, "x"), (51, "https://b.example/", "<p>only", "x"), (52, "https://b.example/2", "", "x")]
    found = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)).collect()}
    assert found[3] == "Title 3\nFish & chips 3\nSecond line 3"  # the constant block is the host's template
    assert found[50] == "" and found[51] == "only" and found[52] == ""


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(k, "https://a.example/", "<article><p>The same</p></article>") for k in range(30)]
    assert {r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {"The same"}


def test_template_is_found_however_the_pages_are_stored(spark):
    page = "<article><p>Read this first</p><p>Line {0}</p></article>"
    rows = [(k, f"https://a.example/{k}", page.format(k)) for k in range(12)]
    pages = spark.createDataFrame(spark.sparkContext.parallelize(rows, 12), "page_id long, url string, html string")
    assert {r.text for r in html.extract(pages).collect()} == {f"Line {k}" for k in range(12)}


def test_template_of_a_host_aligned_in_groups(spark, monkeypatch):
    monkeypatch.setattr(html, "GROUP_PAGES", 10)
    rows = [("a.example", f"<p>Read this first</p><p>Line {k}</p>") for k in range(60)]
    found = html.host_templates(spark.createDataFrame(rows, "host string, html string")).collect()
    assert [r.template for r in found] == [[html.block_key("Read this first")]]


def make_texts(alphabet, count, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(40)) for _ in range(count)]


def test_languages_of_held_out_texts(spark):
    rows = [(t, n) for n, a in (("aa", "abcdefgh"), ("bb", "defghijkl")) for t in make_texts(a, 60, n)]
    docs = spark.createDataFrame([(k, t, n) for k, (t, n) in enumerate(rows)] + [(900, None, "aa"), (901, "12 34", "bb")], "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[k].lang_pred == n for k, (_, n) in enumerate(rows) if k % 3 == 0)
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    assert language.learn(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_toxic_words_are_learned_from_labels(spark):
    rng = random.Random(5)
    texts = make_texts("abcdefgh", 400, 6)
    rows = [(t + (" grumblefoot" if k % 8 == 0 else ""), int(k % 8 == 0)) for k, t in enumerate(texts)]  # an invented insult
    detector = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    other = [(k, t + (" Grumblefoots!" if k % 2 else "")) for k, t in enumerate(make_texts("abcdefgh", 40, rng.random()))] + [(99, None)]
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(other, "doc_id long, text string"), detector).collect()}
    assert all((found[k] >= toxicity.THRESHOLD) == bool(k % 2) for k in range(40)) and found[99] < 0.5


def test_base_score_is_exact_and_the_model_learns(spark):
    texts = [None, "", *make_texts("abcde", 60, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") % 4 > 0).collect()}
    tokens = {k: [*(t or "").encode().lower().split(), b""] for k, t in enumerate(texts)}
    counts = Counter(w for k, t in tokens.items() if k % 4 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for k, t in tokens.items():
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(found[k].base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in t), rel_tol=1e-9)
    assert np.mean([found[k].bits_per_byte for k in tokens if k % 4 == 0 and k > 1]) < 4  # no model: 8


def test_spelling_is_a_distribution():
    speller = scoring.Speller(np.random.default_rng(8).integers(0, 9, (len(scoring.LOOK_BACK), 2, scoring.SLOTS)).astype(np.float32))
    codes = np.arange(256, dtype=np.uint8)
    total = np.ones(256)
    _, hashes, _ = scoring.contexts([b""])
    for bit, slot in scoring.bits(codes, np.repeat(hashes[:, :1], 256, axis=1)):
        x, third, fourth = speller.tables()
        gate = np.minimum(third[slot[3]] + fourth[slot[4]], scoring.GATES - 1)
        p = scoring.squash(sum(speller.weights[:, k][gate] * x[k][slot[k]] for k in range(len(scoring.LOOK_BACK))))
        total *= np.where(bit == 1, p, 1 - p)
    assert math.isclose(total.sum(), 1, rel_tol=1e-6)


def test_sources_meet_their_targets(spark):
    rows = [(k, "w " * (k % 7), ["a", "b", "c", None][min(k % 10, 3)]) for k in range(2000)] + [(5000, None, "a"), (5001, "w", "zz")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, target int")
    found = mixing.mix(docs).select("row.doc_id", "row.source", "size", "source_size", F.col("target").alias("t"), "taken", "positions").collect()
    by = {}
    for r in found:
        by.setdefault((r.source, r.source_size, r.t), []).append(r)
        assert r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    for (_, size, target), members in by.items():
        assert abs(sum(r.taken for r in members) - target) <= 1 and target <= 3 * size
    assert math.isclose(sum(t for _, _, t in by), sum(r["size"] for r in found))
    again = mixing.mix(docs.repartition(5)).select("row.doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_schedule_is_inverted(spark):
    shares = [k / 20 for k in range(21)]
    for demand in mixing.SCHEDULES:
        frame = spark.createDataFrame([(s,) for s in shares], "s double").select(mixing.inverted_schedule(F.col("s"), demand).alias("t"))
        grid = np.linspace(0, 1, 20001)
        rate = np.interp(grid, np.linspace(0, 1, len(demand)), demand)
        area = np.concatenate([[0], np.cumsum((rate[1:] + rate[:-1]) / 2)])
        assert np.allclose([r.t for r in frame.collect()], np.interp(shares, area / area[-1], grid), atol=1e-3)


@pytest.mark.skipif(not os.path.exists(RANKS), reason="no tokenizer files")
def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    texts = [None, "", "a  b\n\n c\t d ", "it's  ünï ", *make_texts("abcdefghij", 150, 9), " ".join(make_texts("abc", 90, 10))]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS).collect()
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and own[0].doc_tokens == len(ids)
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert windows.get(p.sequence_id, 0) == p.offset
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 1024


def test_windows_are_nearly_full():
    rng = random.Random(11)
    sizes = [rng.randint(1, 256) for _ in range(1000)]
    groups = packing.windows(sizes, 1024)
    assert sorted(k for g in groups for k in g) == list(range(1000)) and len(groups) <= sum(sizes) / 1024 * 1.02 + 1


def test_score_of_no_documents_and_of_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
    assert scoring.score(docs.limit(0), F.lit(True)).collect() == []
    found = scoring.score(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(1, 4, 0, 0), (2, 1, 0, 0)}
    assert all(np.isfinite(r.score) and r.score <= 0 for r in found)


def test_word_order_helps(spark):
    rng = np.random.default_rng(5)
    follower = rng.permutation(50)

    def chain(k):
        return " ".join(f"w{(k := follower[k])}" for _ in range(20))
    docs = spark.createDataFrame([(k, chain(k % 50)) for k in range(300)], "doc_id long, text string")
    found = scoring.score(docs, F.col("doc_id") % 4 > 0).where("doc_id % 4 = 0").collect()
    assert all(r.score > 0.5 * r.base_score for r in found)


def test_the_mixer_learns_from_every_word(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MIXER_WORDS", 40)
    words = [f"{'ab' * (k % 5)}word{k}".encode() for k in range(200)]
    vocabulary = spark.createDataFrame([(word, 1) for word in words], "word binary, n long")
    found = scoring.train(vocabulary)
    place = F.xxhash64("word")
    lessons = [[], [], [], [], []]
    for r in vocabulary.select("word", F.pmod(place, F.lit(5)).alias("lesson")).orderBy(place).collect():
        lessons[r.lesson].append(bytes(r.word))
    expected = 0
    for lesson in lessons:
        learner = scoring.Speller(found.counts)
        learner.learn(lesson)
        expected = expected + learner.weights * len(lesson) / len(words)
    assert np.allclose(found.weights, expected)


def test_a_lesson_needs_little_memory():
    rng = np.random.default_rng(4)
    speller = scoring.Speller(rng.integers(0, 9, (len(scoring.LOOK_BACK), 2, scoring.SLOTS)).astype(np.float32))
    lesson = [b"%x" % n for n in rng.integers(1 << 40, 1 << 44, 40_000)]
    tracemalloc.start()
    speller.learn(lesson)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
