"""Jobs over the document tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.language import identify_languages
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.nearest import nearest_by_product
from tidemark.llm.pieces import with_text, with_tokens
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.repeated_sentences import repeated_paragraphs
from tidemark.llm.sharding import shuffled_shards
from tidemark.llm.tokenizer_quality import judge_texts


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, over two-word shingles, and whether it stays."""
    return near_duplicate_groups(spark, documents(spark, folder), words=2)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokeniser measures and the quality verdict of every document."""
    return judge_texts(spark, documents(spark, folder), carry=["doc_id"]).select("doc_id", "verdict.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shuffled shards whose row counts differ by one at most."""
    sized = documents(spark, folder).selectExpr(
        "doc_id", "cast(coalesce(octet_length(text), 0) + 16 as long) as size", "crc32(coalesce(text, '')) as text_crc32")
    return shuffled_shards(spark, sized, 40).selectExpr(
        "doc_id", "size", "text_crc32", "'rows' as law", "shard", "slot", "cast(null as int) as grown_shard")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again anywhere."""
    return remove_repeated_passages(spark, documents(spark, folder).select("doc_id", "text")).selectExpr(
        "doc_id", "stripped.n_bytes", "stripped.n_removed", "stripped.n_spans", "sha2(stripped.kept, 256) as kept_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the place and the similarity."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_benchmark_passages(spark, documents(spark, folder).select("doc_id", "text"), benchmark).selectExpr("doc_id", "inline(leaks)")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    tokens = with_tokens(spark, documents(spark, folder).select("doc_id", "text"))
    return with_text(spark, tokens).selectExpr("doc_id", "size(token_ids) as n_tokens", "token_ids", "decoded <=> text as exact")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, folder).withColumn("held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"))
    labelled = docs.filter("not held_out").select("text", "lang")
    return identify_languages(spark, docs.select("doc_id", "held_out", "text"), labelled).select("doc_id", "held_out", "language.*")


def repeated_document_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence or line that documents share or nearly share, with its group and whether it stays."""
    return repeated_paragraphs(spark, documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings of highest inner product for every hundredth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").selectExpr("vec_id as id", "embedding as vector")
    return nearest_by_product(spark, rows).withColumnRenamed("id", "vec_id")
