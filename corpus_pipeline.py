"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir). Its result is written under the shared
checkpoint folder and read again as the next stage's documents. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import near_duplicates, packing, quality_model, queries, toxicity
from tessera.sources.storage import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, queries.quality_classifier(spark, tables_dir), queries.QUALITY_LEVEL)


def keep_civil_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with toxic spans."""
    return toxicity.keep_civil(docs, queries.toxicity_tagger(spark, tables_dir), queries.TOXICITY_LEVEL)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents to the target weights; those of short sources may come twice."""
    return queries.mixed(docs).select(*[f"`{x}`" for x in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", keep_civil_text),
    ("near duplicates", keep_one_of_each),
    ("source mixture", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
