"""Every stage of the corpus pipeline on odd and on missing documents. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import uuid

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, language: str) -> str:
    words = {"en": "the old mill stands near a quiet river where children play", "de": "die alte Mühle steht nahe dem ruhigen Fluss und Kinder spielen"}
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(words[language].split()) + draw.choice("abcdefg")) for _ in range(120))


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    rows = [(i, prose(i, "en" if i % 2 else "de"), "en" if i % 2 else "de", None, None) for i in range(40)]
    rows += [(100, rows[0][1], "de", None, None), (101, None, None, None, None), (102, "", "en", None, None), (103, "1 2 3", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(101, 0, None), (102, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("a", rows[7][1]), ("b", None), (None, "..."), ("a", rows[7][1])]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, gone", [
    ("quality rules", {101, 102, 103}), ("language ID", {101, 102, 103}), ("near-duplicates", {100, 102}), ("benchmark decontamination", {7}),
])
def test_filters_drop_only_what_they_should(spark, folder, name, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {*range(40), 100, 101, 102, 103} - {r.doc_id for r in kept.collect()} == gone


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_whole_pipeline_packs_what_is_left(spark, folder):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(40)) - {7}
