"""From raw documents to training sequences, in stages that are each written and read again."""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus_queries import tokenizer_file
from cohortlens.llm.exact_dedup import exact_duplicates
from cohortlens.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.repeated_text import remove_repeats
from cohortlens.llm.simhash_dedup import simhash_duplicates
from cohortlens.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_PROBABILITY = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language the labels teach; without letters there is none."""
    found = identify_languages(docs, train_language_model(docs)).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_PROBABILITY))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(*COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    kept = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS).dropDuplicates()


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of close fingerprints."""
    kept = simhash_duplicates(docs, words=3, radius=3).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages seen earlier; a character that a cut splits goes too.  Documents with nothing left go."""
    left = remove_repeats(docs, whole_characters=True, also=("lang", "source"))
    return (left.withColumn("text", F.col("kept").cast("string")).where(F.trim("text") != "")
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences whose lengths are powers of two."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("language", known_language), ("exact copies", without_copies), ("near copies", without_near_copies),
          ("repeated passages", without_repeats), ("packing", sequences)]


def stage_tables(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents of a folder and then what each stage but the last kept of them, as written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    yield "documents", docs
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    *_, (_, docs) = stage_tables(spark, sf_dir)
    return STAGES[-1][1](spark, docs, sf_dir)


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and characters that each stage gets, keeps and drops, for each source, to see what a run changed.

    The last stage keeps every document it gets, so it has no rows.  A null source is one of its own.
    """
    counts = None
    for at, (name, docs) in enumerate(stage_tables(spark, sf_dir)):
        # Each table counts as what its own stage kept and as what the next one got.
        sides = F.array(*(F.struct(F.lit(stage).alias("position"), F.lit(label).alias("stage"), F.lit(kept).alias("kept"))
                          for stage, label, kept in ((at, name, True), (at + 1, STAGES[at][0], False))
                          if 0 < stage < len(STAGES)))
        found = (docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters"))
                 .select("source", "documents", "characters", F.inline(sides)))
        counts = found if counts is None else counts.unionByName(found)

    def total(column: str, kept: bool):
        return F.sum(F.when(F.col("kept") == kept, F.col(column)).otherwise(0))

    return counts.groupBy("position", "stage", "source").agg(
        total("documents", False).alias("documents_in"), total("documents", True).alias("documents_kept"),
        (total("documents", False) - total("documents", True)).alias("documents_dropped"),
        total("characters", False).alias("characters_in"), total("characters", True).alias("characters_kept"))
