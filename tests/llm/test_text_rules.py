"""Secret scan and quality rules against plain-Python versions, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallakit.llm import quality, secrets

DOCS = "doc_id long, text string, source string, kept int"
# Invented credentials and deliberately odd texts.
TEXTS = [
    None, "", "  \n ", "plain words and nothing else", 'é token = "abcdef0123" and PASSWORD: short', "secret=token: abcdefgh",
    "AKIA" + "Z9" * 8 + " and AKIAABC", "x" + "0123456789abcdef" * 2 + "y", "a b c d e a b c d e a b c d e",
    "line one\nline one\n\nLINE #*$ <b>", "key Zk3vQ9xT7mB2nL5wR8yP1cD6 end", "getElementsByTagNameAndClass internationalization",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "s", 1) for k, t in enumerate(TEXTS + TEXTS[3:5])], DOCS)


def known_spans(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text, re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_secrets_equal_a_plain_search(docs):
    for r in secrets.find_secrets(docs).select("row.text", "known", "spans").collect():
        assert [tuple(s) for s in r.known] == known_spans(r.text or "")
        assert set(r.known) <= set(r.spans)


def test_random_strings_are_found_and_words_are_not(spark):
    random.seed(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = [(k, "see " + "".join(random.choices(letters, k=32)) + " there") for k in range(50)]
    words = [(100, "internationalization-and-more"), (101, "https://example.com/2024/05/12/some-long-article"), (102, "1" * 30)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(keys + words, "doc_id long, text string")).select(
        "row.doc_id", "spans").collect()}
    assert sum(bool(found[k]) for k, _ in keys) >= 48
    assert not found[100] and not found[101]


def test_random_strings_are_found_whatever_stands_beside_them(spark):
    # Keys, names and addresses are made up for the test.
    key = "Zk3vQ9xT7mB2nL5wR8yP1cD6hJ4sF0gA"
    places = ["SIGNING_KEY={}", "AWS_SECRET_ACCESS_KEY={}", "https://a.example/x?sig={}", "the key is {}.", "postgres://u:{}@db", "part.{}.part"]
    ordinary = ["https://docs.example.com/reference/configuration/environment-variables.html", "first.last-name-of-someone@mail.example.com",
                "MAXIMUM_NUMBER_OF_CONNECTIONS=some_default_configuration_name", "org.example.AbstractSingletonProxyFactoryBean.java",
                "/usr/local/lib/python3.12/site-packages/example_package/__init__.py", "https://a.example/2024/05/12/some-long-article.html"]
    rows = [(k, t.format(key)) for k, t in enumerate(places + ordinary)]
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.spans] for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).select("row.*", "spans").collect()}
    assert found == {k: [key] if k < len(places) else [] for k, _ in rows}


@pytest.mark.parametrize("length", [24, 32, 44])
def test_keys_of_every_encoding_are_found(spark, length):
    # Keys are drawn at random for the test.
    rng = random.Random(length)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"base62": upper + lower + digits, "lower": lower + digits, "base32": upper + "234567", "letters": lower}
    rows = [(name, "the key is " + "".join(rng.choices(alphabet, k=length))) for name, alphabet in alphabets.items() for _ in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "name string, text string"))
    recall = {r.name: r.share for r in found.groupBy("row.name").agg(F.avg((F.size("spans") > 0).cast("int")).alias("share")).collect()}
    assert min(recall.values()) >= (0.9 if length >= 32 else 0.8), recall


def test_texts_full_of_keys_are_redacted_like_plain_replacement(spark):
    # Keys are drawn at random for the test; "é" takes two bytes.
    rng = random.Random(3)
    text = "".join("é" * rng.randrange(1, 9) + " " + "".join(rng.choices("0123456789abcdef", k=32)) + " " for _ in range(20_000))
    texts = [text, text[:300], "secret=" + "0123456789abcdef" * 3 + "g" + "0123456789abcdef" * 2 + " end"]
    clean = secrets.redact(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    found = {r.doc_id: r.text for r in clean.collect()}
    assert found == {0: re.sub("[0-9a-f]{24,}", "[secret]", text), 1: re.sub("[0-9a-f]{24,}", "[secret]", text[:300]), 2: "[secret] end"}


def test_redaction_keeps_columns_and_leaves_no_secret(docs):
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[3] == TEXTS[3] and texts[0] is None and texts[4].startswith("é [secret]")


def test_counts_equal_a_plain_count(docs):
    for r in quality.text_statistics(docs).select("row.*", *[F.col(c).alias(f"_{c}") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(5)}
        assert (r._n_words, r._word_chars, r._n_symbols, r._n_dup_lines, r._n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_rules_learn_the_labelled_difference(spark):
    random.seed(2)
    words = [f"w{k}" for k in range(500)]
    rows = [(k, " ".join(random.choices(words, k=60)) + (" ###" * 15 if k % 5 == 0 else ""), int(k % 5 != 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality.learn_rules(quality.labelled_documents(table.select("doc_id", "text"), table.select("doc_id", "quality")))
    kept = {r.doc_id: r.kept for r in quality.judge(table, rules).select("row.doc_id", "kept").collect()}
    assert sum(kept[k] == bool(q) for k, _, q in rows) >= 396


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert secrets.find_secrets(none).count() == quality.judge(none, []).count() == 0
    assert quality.learn_rules(none.select("doc_id", "text", F.lit(1).alias("bad"))) == []
