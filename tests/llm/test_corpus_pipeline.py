"""Every stage of the corpus pipeline, and all of them in a row, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words long, key string"  # the last two are extra
WORDS = {"en": "the river and a house by old trees where they walked with their friends every morning".split(),
         "de": "der fluss und ein haus bei alten eichen wo sie mit ihren freunden jeden morgen gingen".split()}


def prose(seed, lang="en", words=80):
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS[lang]) + picked.choice(["", "", "s", "er"]) for _ in range(words))


PASSAGE = prose(900)
TEXTS = {n: prose(n, lang) for n, lang in zip(range(1, 41), ["en", "de"] * 20)} | {
    50: prose(1).replace(" ", "  "),  # equal to 1 but for white space, and longer
    60: f"{prose(60)} {PASSAGE} {prose(61)}", 61: f"{prose(62)} {PASSAGE} {prose(63)}",
    70: None, 71: "", 72: "12 34 !", 80: prose(80, words=60000)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, None if n > 40 else ["de", "en"][n % 2], None if n % 3 else "site", None, 1, "k") for n, text in TEXTS.items()]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)  # one row twice


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_language_keeps_what_has_letters(spark, docs):
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == pipeline.COLUMNS
    assert texts(kept) == {n: t for n, t in TEXTS.items() if n not in (70, 71, 72)}


def test_one_of_equal_documents_stays(spark, docs):
    kept = pipeline.without_copies(spark, docs, "")
    assert kept.columns == pipeline.COLUMNS
    # The longer of equal texts stays, and of null and empty the smaller id.
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(TEXTS) - {1, 71})


def test_one_of_close_documents_stays(spark, docs):
    near = spark.createDataFrame([(90, TEXTS[80] + " end", "en", None, None, 1, "k")], SCHEMA)
    kept = pipeline.without_near_copies(spark, docs.union(near), "")
    assert kept.columns == pipeline.COLUMNS
    assert set(texts(kept)) == set(TEXTS) - {50, 71}


def test_repeated_passages_go(spark, docs):
    kept = pipeline.without_repeats(spark, docs.where("doc_id != 50"), "")
    assert kept.columns == pipeline.COLUMNS
    found = texts(kept)
    assert set(found) == set(TEXTS) - {50, 70, 71}
    assert PASSAGE in found[60] and PASSAGE[20:-20] not in found[61]
    assert found[61].startswith(prose(62)[:-5]) and found[61].endswith(prose(63)[5:])
    assert all(found[n] == TEXTS[n] for n in found if n != 61)


def test_stages_in_a_row(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    sizes = {r.doc_id: (r.n, r["all"]) for r in packed.collect()}
    assert set(sizes) == set(TEXTS) - {1, 70, 71, 72}
    assert all(n == whole for n, whole in sizes.values())
    counts = pipeline.stage_counts(spark, str(tmp_path)).groupBy("position", "stage").agg(
        *(F.sum(c).alias(c) for c in ("documents_in", "documents_kept", "documents_dropped"))).orderBy("position")
    n = len(TEXTS)
    assert [tuple(r)[1:] for r in counts.collect()] == [
        ("language", n + 1, n - 2, 3), ("exact copies", n - 2, n - 4, 2), ("near copies", n - 4, n - 4, 0),
        ("repeated passages", n - 4, n - 4, 0)]


def test_no_documents(spark, docs, tmp_path):
    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
    assert pipeline.stage_counts(spark, str(tmp_path)).count() == 0
