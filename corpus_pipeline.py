"""From raw documents to packed training sequences: quality rules, near copies,
repeated passages, secrets and packing, each stage on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import run_folder
from barforge.llm import packing, quality_rules, repeated_windows, secret_scan, set_join
from barforge.llm.word_encoding import tokenizer_path

NEAR_COPY = set_join.Rule(words=5, percent=80)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where it has that column, counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of every group of near copies."""
    groups = set_join.near_copies(docs, NEAR_COPY)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share."""
    return _measured(repeated_windows.cut_repeats(docs).select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _measured(secret_scan.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [("quality rules", keep_good), ("near copies", keep_one_copy), ("repeated passages", cut_repeats),
          ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents, each written and read again before the next."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
