"""Stages of the corpus pipeline: each takes (spark, documents, folder of tables) and returns a DataFrame.

All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import written
from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.pieces import with_tokens
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.tokenizer_quality import judge_texts


def set_aside(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads, and all others as ``given``, so that those it adds replace none."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c not in read]).alias("given"), *read)


def restored(rows: DataFrame, docs: DataFrame, *read: str) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in read else F.col("given")[c].alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts that pass the length, repetition and tokeniser rules."""
    return restored(judge_texts(spark, set_aside(docs, "text", "lang")).filter("verdict.kept"), docs, "text", "lang")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies, over five-word shingles: that with the smallest id.

    Every row counts by itself, so of rows with equal ids or none one stays as well; a row without an
    id stays only where its group has no id at all.
    """
    rows = written(spark, set_aside(docs).withColumn("_row", F.monotonically_increasing_id()), "one-of-each-group")
    groups = near_duplicate_groups(spark, rows.select("_row", "given.text"), "_row").select("_row", "component_id")
    first = rows.select("_row", "given.doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")).select("first._row")
    return restored(rows.join(first, "_row", "left_semi"), docs)


def strip_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that occur more than once; ``n_chars`` follows the new text.

    A cut may part a character of several bytes; its rest is dropped. Documents that the cuts leave
    without any word go, as nothing of them remains.
    """
    stripped = remove_repeated_passages(spark, set_aside(docs, "text")).select("given", F.when(
        F.col("stripped.n_removed") > 0, valid_text(F.col("stripped.kept"))).otherwise(F.col("text")).alias("left"))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return stripped.filter("left rlike '[^ \\t-\\r]'").select(
        *[new[c].alias(c) if c in new else F.col("given")[c].alias(c) for c in docs.columns])


def valid_text(data: F.Column) -> F.Column:
    """UTF-8 bytes as text, without bytes that are no part of a character.

    Spark marks those with U+FFFD. Such characters of the text itself stand aside as U+10FFFF, which no text uses.
    """
    aside, mark = F.lit("\U0010FFFF"), F.lit("�")
    return F.replace(F.replace(F.make_valid_utf8(F.replace(data.cast("string"), mark, aside)), mark, F.lit("")), aside, mark)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return restored(find_benchmark_passages(spark, set_aside(docs, "text"), benchmark).filter("size(leaks) = 0"), docs, "text")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's id, language, source and token ids, ready for training."""
    return with_tokens(spark, docs).selectExpr("doc_id", "lang", "source", "size(token_ids) as n_tokens", "token_ids")
