"""Fingerprints, personal data, languages, quality and the whole pipeline."""

import hashlib
import random
import re

import corpus_pipeline
from pyspark.sql import functions as F

from parcelspark.llm import fingerprints, languages, personal_data, quality
from tests.conftest import sf_dir


def test_fingerprints_follow_edits(spark):
    random.seed(2)
    texts = [None, "", "ab", "x" * 50_000] + [" ".join(random.choice("abcdefgh") * 3 for _ in range(300)) for _ in range(20)]
    rows = [(3 * i, t, 0) for i, t in enumerate(texts)]
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tie int").repartition(5)
    found = {r["doc_id"]: r for r in fingerprints.neighbour_fingerprints(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[3 * i]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_next"] <= 1 and (text != edited or row["near_edited"] == 1)


def test_order_of_the_text_counts():
    words = [f"word{i}" for i in range(300)]
    text = " ".join(words)
    near = " ".join(words[:150] + ["new"] + words[151:])
    turned = " ".join(words[150:] + words[:150])
    sketch = fingerprints.fingerprint(text)
    assert fingerprints.likeness(sketch, fingerprints.fingerprint(near)) > 0.8
    assert fingerprints.likeness(sketch, fingerprints.fingerprint(turned)) < 0.8


def searched(text):
    """The same spans by plain pattern searches."""
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


def test_personal_data_matches_pattern_searches():
    random.seed(3)
    # Made-up addresses and numbers, whole and cut.
    parts = ["a", "@", "a@b.c", ".", "-", "+", "1", "255", "256", "1.2.3.4", " ", "(", "4111 1111 1111 1111", "+49 30 123", "é"]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 14)))
        assert personal_data.listed(personal_data.find_spans(text), personal_data.BASE_KINDS) == searched(text), text


def test_redaction():
    text = "mail a@b.co or +49 30 1234567, account no: DE89370400440532013000, ftp://joe:pw@x.org/a"  # made up
    assert personal_data.redacted(text, personal_data.find_spans(text)) == (
        "mail [EMAIL] or [PHONE], account no: [ACCOUNT], [ADDRESS]/a")


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "1." * 150_000):
        personal_data.find_spans(text)


def test_languages_on_held_out_texts(spark):
    found = languages.run_language_identification(spark, sf_dir())
    docs = spark.read.parquet(sf_dir() + "/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").filter("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    training = spark.createDataFrame([(1, "the cat and the dog " * 9, "en"), (2, "der hund und die katze " * 9, "de"),
                                      (3, None, "en"), (4, "x", None)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the dog"), (None, "die katze")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(docs, training).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", None: "de"}
    nothing = languages.identify_languages(docs, training.limit(0)).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_letters_beyond_the_first_plane(spark):
    """Made-up texts: two emoji, and two letters whose last 16 bits are no letters."""
    training = spark.createDataFrame([(1, "the cat and the dog " * 9, "en")], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "\U0001F923 \U0001F914"), (2, "\U0002000B\U0002000C"), (3, "\U00020020")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(docs, training).collect()}
    assert found == {1: "und", 2: "en", 3: "en"}


def test_language_models_keep_rare_runs(spark):
    # Made-up texts of random letters: two languages that differ only in runs they hold once.
    random.seed(4)
    common = ["".join(chr(random.randrange(0x4e00, 0x6000)) for _ in range(5_000)) for _ in range(80)]
    rare = {lang: "".join(chr(random.randrange(0x7000, 0x7800)) for _ in range(300)) for lang in ("aa", "bb")}
    training = spark.createDataFrame([(i, text, lang) for lang in rare for i, text in enumerate([*common, rare[lang]])],
                                     "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, rare["aa"][50:150]), (2, rare["bb"][50:150])], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(docs, training).collect()}
    assert found == {1: "aa", 2: "bb"}


def test_small_languages_reject_texts(spark):
    # Made-up texts: one of 40,000 is in the second language.
    training = spark.range(40_000).selectExpr("id AS doc_id", "IF(id = 7, 'der hund und die katze', 'the cat and the dog') AS text",
                                             "IF(id = 7, 'de', 'en') AS lang")
    docs = spark.createDataFrame([(1, "die katze und der hund"), (2, "undxqj undvvk undwwz undqqy")], "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in languages.identify_languages(docs, training).collect()}
    assert found == {1: ("de", False), 2: ("de", True)}


def test_scores_are_calibrated_on_all_training_texts(spark, monkeypatch):
    """Made-up texts, more than a thousand of each language."""
    calibrate, seen = languages.calibrate, []

    def counted(measured, *rest):
        seen.append(measured.count())
        return calibrate(measured, *rest)
    monkeypatch.setattr(languages, "calibrate", counted)
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'der hund', 'the dog') AS text", "IF(id % 2 = 0, 'de', 'en') AS lang")
    for training in (docs.filter("doc_id >= 100"), F.col("doc_id") >= 100):
        found = languages.identify_languages(docs, training).groupBy("lang_pred").count().collect()
        assert {tuple(r) for r in found} == {("de", 1500), ("en", 1500)}
    assert seen == [2900, 2900]


def test_quality_agrees_with_held_out_labels(spark):
    docs = spark.read.parquet(sf_dir() + "/documents.parquet")
    labels = spark.read.parquet(sf_dir() + "/labels.parquet").filter("quality IS NOT NULL")
    rated = quality.with_quality(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1").withColumnRenamed("quality", "label"), "doc_id").collect()
    assert sum((r["quality"] >= 0.5) == (r["label"] == 1) for r in rated) > 0.97 * len(rated)


def test_small_sites_are_shrunk_more(spark):
    rows = [(f"h{i}", "p", 0.9 if i % 2 else 0.3) for i in range(20) for _ in range(50)] + [("small", "p", 0.0)]
    sites = {r["host"]: r for r in quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert abs(sites["h0"]["site"] - 0.3) < 0.05 and sites["small"]["site"] > 0.15


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "a b", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["quality"] for r in quality.with_quality(docs, labels).collect()} == {0.5}
    assert quality.with_quality(docs.limit(0), labels).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    root = sf_dir("sf0.001")
    docs = spark.read.parquet(root + "/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, root).cache()
        assert docs.columns == columns and 0 < docs.count() <= before.count(), name
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_stages_keep_odd_rows(spark):
    """Made-up rows: missing values, repeated rows, and columns with names that the stages use."""
    docs = spark.createDataFrame([(1, None, None, None, "x"), (2, "", "s", "en", "y"), (2, "", "s", "en", "y"), (None, "good words here", "s", None, "z"),
                                  (5, "a b@c.de " * 3, "s", "en", None)], "doc_id long, text string, source string, lang string, quality string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir("sf0.001"))
        assert kept.columns == docs.columns and {r["quality"] for r in kept.collect()} <= {"x", "y", "z", None}, name
        assert stage(spark, docs.limit(0), sf_dir("sf0.001")).count() == 0, name
