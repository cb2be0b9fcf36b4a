"""Quality rules against plain counts, and operators on repeated rows and clashing columns; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.llm.test_documents import words
from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.pieces import with_text, with_tokens
from tidemark.llm.revisits import resolve_revisits
from tidemark.llm.sharding import shuffled_shards
from tidemark.llm.tokenizer_quality import judge_texts

PLAIN = ("the river ran past old houses where people sat and talked about weather work children music food and small "
         "things that had happened during their long day before they walked home again through quiet streets").split()


def prose(seed: int, n: int = 150) -> str:
    return " ".join(random.Random(seed).choices(PLAIN, k=n))


def counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_base_counts_equal_plain_ones(spark):
    pick = random.Random(3)
    texts = [None, "", " \n\t\x0b", "a", "é ü # | <b>", "x " * 5000, "same line\n" * 9 + " \n \n same line\r\n"]
    for seed in range(60):
        parts = [prose(seed * 7 + pick.randrange(3), pick.randrange(1, 25)) for _ in range(pick.randrange(1, 9))]
        texts.append("".join(p + pick.choice(["\n", " ", "\n\n", " $%& ", "\x0c", " ź\U0001f600 "]) for p in parts + parts[:pick.randrange(3)]))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in judge_texts(spark, docs).collect():
        v, want = row.verdict, counts(texts[row.doc_id])
        assert (v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words) == want
        assert v.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_each_band_rejects_what_it_is_for(spark):
    pick = random.Random(4)
    odd = {"letters": " ".join("".join(pick.choices("bcdfgjkqvwxz", k=7)) for _ in range(150)),
           "bytes": " ".join(chr(0x12000 + pick.randrange(900)) + w for w in prose(900).split()),
           "few words": " ".join(pick.choices(["the", "people", "walked"], k=150))}
    rows = [(f"plain {i}", prose(i), "en") for i in range(80)] + [(name, text, "en") for name, text in odd.items()]
    got = {r.name: r.verdict for r in judge_texts(spark, spark.createDataFrame(rows, "name string, text string, lang string")).collect()}
    assert {name for name, v in got.items() if not v.kept} == set(odd)
    assert not any(v.base_failed for v in got.values())
    usual = got["plain 0"]
    assert got["letters"].chars_per_token < 0.7 * usual.chars_per_token
    assert got["bytes"].byte_share > usual.byte_share + 0.1
    assert got["few words"].entropy < usual.entropy - 0.45


def test_shards_replace_columns_of_their_names(spark):
    rows = spark.createDataFrame([(i % 20, 7, 7, "x") for i in range(50)], "doc_id long, number int, shard int, slot string")
    got = shuffled_shards(spark, rows, 3).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(3) for i in range(17 - (s == 2))]
    assert Counter(r.doc_id for r in got) == Counter(i % 20 for i in range(50))


def test_revisits_with_equal_times_repeated_ids_and_clashing_columns(spark):
    start = datetime(2024, 1, 1)
    rows = [("s1", "response", start, {"etag": "a"}, "old"), ("s2", "response", start, {"etag": "a"}, "new"), ("s2", "response", start, {"etag": "a"}, "new"),
            *[("v1", "revisit", start + timedelta(hours=1), {"etag": "a"}, None)] * 3, ("v2", "revisit", start, {"etag": "a"}, None)]
    table = spark.createDataFrame([(*r, "http://e.com/", "mine", "mine", 1) for r in rows],
                                  "record_id string, type string, date timestamp, headers map<string, string>, payload string, url string, source_id string, outcome string, uri int")
    got = sorted((r.record_id, r.source_id, r.outcome, r.payload) for r in resolve_revisits(spark, table).collect())
    assert got == [("v1", "s2", "match", "new"), ("v2", None, "missing", None)]


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_are_tokenised_and_searched_alike(spark, copies):
    item = " ".join(words(40, 60))
    docs = spark.createDataFrame([(1, "start " + item, "old")] * copies + [(2, prose(5), "old")] * copies, "doc_id long, text string, token_ids string")
    tokens = with_text(spark, with_tokens(spark, docs)).collect()
    assert len(tokens) == 2 * copies and all(r.decoded == r.text for r in tokens)
    found = find_benchmark_passages(spark, docs, spark.createDataFrame([(9, item), (9, item)], "item_id long, text string")).collect()
    assert Counter((r.doc_id, len(r.leaks) > 0, r.token_ids) for r in found) == {(1, True, "old"): copies, (2, False, "old"): copies}
