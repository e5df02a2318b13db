"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``. ``run`` writes the result of every
stage to the shared folder and reads it again, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm import language_id, line_quality
from mailpulse.llm.decontamination import benchmark_overlap
from mailpulse.llm.packing import pack, token_pieces
from mailpulse.llm.simhash import near_duplicates
from mailpulse.llm.tokens import default_tokenizer
from mailpulse.sources.tables import table_path
from mailpulse.sources.workspace import shared_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    field = line_quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return line_quality.line_quality(docs, field).where("quality.kept").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays in doubt.

    If no document names its language there is nothing to learn from, and only those without letters go.
    """
    model = language_id.train(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.identify_language(docs, model).where("NOT language.ambiguous").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    found = benchmark_overlap(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    # the workers live on from stage to stage, so few words are remembered
    return pack(token_pieces(docs, default_tokenizer(), words_kept=200_000))


STAGES = [
    ("quality rules", keep_quality),
    ("language ID", keep_known_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = os.path.join(shared_folder(spark), "corpus-pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
