"""The operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.best_fit_packing import pack_best_fit
from cohortlens.llm.chunked_bpe import decode_documents, encode_documents
from cohortlens.llm.embedding_dedup import embedding_links
from cohortlens.llm.exact_dedup import exact_duplicates
from cohortlens.llm.language_id import identify_languages, train_language_model
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.phrase_mining import mine_phrases
from cohortlens.llm.repeated_text import remove_repeats
from cohortlens.llm.simhash_dedup import simhash_duplicates
from cohortlens.llm.token_store import read_tokens, write_tokens
from cohortlens.session import work_folder


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more seen earlier."""
    return remove_repeats(_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.length).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in three bits at most."""
    return simhash_duplicates(_documents(spark, base_dir), words=3, radius=3)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of up to 1024 tokens, with a checksum of the ids of each piece."""
    return pack_documents(_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_fitted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole documents in few sequences of up to 2048 tokens, with a checksum of the ids of each piece."""
    return pack_best_fit(_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_links(spark.read.parquet(f"{base_dir}/embeddings.parquet"), cosine=0.95)


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then list what the files hold."""
    folder = work_folder(spark, "tokens")
    write_tokens(_documents(spark, base_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them, picked by id."""
    docs = _documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return drop_boilerplate_lines(spark.read.parquet(f"{base_dir}/pages.parquet"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give a digest of both."""
    path = tokenizer_file("byte_bpe_50k.json")
    return decode_documents(encode_documents(_documents(spark, base_dir), path), path).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_duplicates(_documents(spark, base_dir))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(_documents(spark, base_dir))
