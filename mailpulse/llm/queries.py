"""The operators of this package, applied to the tables of a data folder.

Each function takes (spark, tables_dir) and covers its whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm import language_id, line_quality
from mailpulse.llm.chat import chat_texts
from mailpulse.llm.decontamination import benchmark_overlap
from mailpulse.llm.filter_audit import filter_interactions
from mailpulse.llm.html_text import extract_text
from mailpulse.llm.licenses import license_notices
from mailpulse.llm.packing import pack, token_pieces
from mailpulse.llm.simhash import near_duplicates
from mailpulse.llm.token_counts import token_counts
from mailpulse.llm.token_files import read_token_files, write_token_files
from mailpulse.llm.tokens import default_tokenizer
from mailpulse.sources.tables import table_path
from mailpulse.sources.workspace import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(token_pieces(_table(spark, tables_dir, "documents"), default_tokenizer()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = _table(spark, tables_dir, "documents")
    field = line_quality.train(documents, _table(spark, tables_dir, "labels"))
    judged = line_quality.line_quality(documents.select("doc_id", "text"), field)
    return judged.select("doc_id", "quality.*")


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered chats, without snapshots of longer ones."""
    return chat_texts(_table(spark, tables_dir, "conversations"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "passages",
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, and list the documents as read back from them."""
    path = os.path.join(shared_folder(spark), "token-files", uuid.uuid4().hex)
    write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out() -> Column:
    """A fifth of the documents, which the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    model = language_id.train(documents, ~_held_out())
    found = language_id.identify_language(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_notices(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts(_table(spark, tables_dir, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def filter_interaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in every order in which they can be applied, per language."""
    return filter_interactions(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
