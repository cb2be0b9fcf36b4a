"""Cleaning of a text corpus for model training: one operator a stage, each stage written and reread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import stages
from tidemark.llm.components import written

STAGES = [
    ("quality rules", stages.keep_good_texts),
    ("near-duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.strip_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_texts),
    ("tokenisation", stages.encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
