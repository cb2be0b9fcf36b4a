"""Stages of the corpus pipeline, one after the other, on made-up texts."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_documents import words
from tidemark.llm.stages import keep_one_of_each_group, strip_repeated_passages, valid_text


def test_one_row_of_repeated_rows_and_of_copies_without_id_survives(spark):
    twice, unnamed, nameless, single = (" ".join(words(seed, 80)) for seed in (30, 31, 32, 33))
    rows = [(7, twice), (7, twice), (8, unnamed), (None, unnamed), (None, nameless), (None, nameless), (9, single), (9, "other text of that id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = strip_repeated_passages(spark, keep_one_of_each_group(spark, docs, ""), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted(
        [(7, twice), (8, unnamed), (None, nameless), (9, single), (9, "other text of that id")], key=str)


#: Columns named as those that the operators add.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, verdict string, stripped int, leaks string, _row string, given int"


def test_all_stages_keep_clean_texts_and_their_columns(spark, tmp_path):
    item, passage = " ".join(words(50, 60)), " ".join(words(51, 70))
    clean = {i: " ".join(words(60 + i, 120)) for i in range(6)}
    texts = clean | {10: clean[0], 11: "junk " * 5, 12: " ".join(words(70, 40)) + " " + item, 13: " ".join(words(71, 60)) + " " + passage,
                     14: " ".join(words(72, 60)) + " " + passage, 15: None, 16: ""}
    rows = [(i, t, "en", "s", len(t or ""), "mine", 5, "own", f"r{i}", 8) for i, t in texts.items()]
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == before.schema.names, name
        kept = ["verdict", "stripped", "leaks", "_row", "given"]
        assert {tuple(r)[1:] for r in docs.select("doc_id", *kept).collect()} <= {("mine", 5, "own", f"r{i}", 8) for i in texts}, name
        assert stage(spark, before.limit(0), str(tmp_path)).count() == 0
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i: left.get(i) for i in clean} == clean
    assert set(left) == {*clean, 13, 14} and passage[:150] not in left[13] + left[14]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in tokens} == set(left) and all(r["n_tokens"] > 50 for r in tokens)


def test_only_what_a_cut_parts_is_dropped(spark):
    data = "a�é".encode() + "é".encode()[:1] + b"b" + "€".encode()[1:] + b"c"
    assert spark.createDataFrame([(data,)], "d binary").select(valid_text(F.col("d"))).first()[0] == "a�ébc"
