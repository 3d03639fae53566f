"""From raw documents to packed training sequences.

``run`` applies the STAGES in turn. Each stage is written as a Parquet table that
the next one reads, so a stage can be run again without those before it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import job_folder, table_path
from keyedflow.llm.batches import kept
from keyedflow.llm.near_copies import near_copy_groups
from keyedflow.llm.packing import pack_documents
from keyedflow.llm.passages import remove_repeated_passages
from keyedflow.llm.pseudonyms import pseudonymize
from keyedflow.llm.quality import passing
from keyedflow.operators.running import staged_rows_removed

SEQUENCE_TOKENS = 2048


def _of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is in ``chosen``."""
    ids = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Equal rows count as one. Other rows that share an id, or have none, cannot be told
    apart here: all stay if one does."""
    groups = near_copy_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = kept(groups.groupBy("doc_id").agg(F.count("*").alias("n")))
    return _of(docs, first.where("n = 1")).union(_of(docs, first.where("n > 1")).distinct())


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that still occur more than once."""
    return _measured(remove_repeated_passages(docs), docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data. The key comes from the
    environment variable PSEUDONYM_KEY. Without it every run draws a key of its own and
    keeps it nowhere, so that nobody can undo its pseudonyms or link them to another run's."""
    return _measured(pseudonymize(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document's pieces and their places in the training sequences."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, vocabulary_file, SEQUENCE_TOKENS)


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the length of the changed text."""
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. The stages' tables stay below
    the cluster's checkpoint folder, in a folder of their own for each run; what a stage
    wrote on the way is removed."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = job_folder(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        with staged_rows_removed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
