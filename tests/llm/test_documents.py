"""Operators on small tables of texts made up for the tests, against plain versions of their rules."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidemark.llm import pieces as pieces_module
from tidemark.llm import repeated_passages as passages_module
from tidemark.llm.components import components
from tidemark.llm.decontamination import Items, find_benchmark_passages, search
from tidemark.llm.language import identify_languages
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.pieces import with_text, with_tokens
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.repeated_sentences import repeated_paragraphs
from tidemark.llm.sharding import domain, permuted, shuffled_shards
from tidemark.llm.tokenizer_quality import judge_texts, read_vocabulary
from tidemark.llm.words import PLAIN, column_bytes, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, verdict string, id long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(n)]


def edited(text: list[str], every: int) -> list[str]:
    return [w + "x" if i % every == every - 1 else w for i, w in enumerate(text)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, odd texts and one long text."""
    base, other, passage = words(1, 300), words(2, 80), " ".join(words(3, 60))
    return [" ".join(base), " ".join(base), " ".join(edited(base, 40)), " ".join(edited(edited(base, 40), 37)),
            " ".join(other), " ".join(other[:40]) + ". " + passage + ". " + " ".join(words(4, 30)),
            "Ein Anfang. " + passage + ".\n" + " ".join(words(5, 50)), None, None, "", " \n\t", "one", "ONE", "é" * 150, "ab" * 700,
            "\U0001f600 ▁ \x00 ź  two", " ".join(words(6, 30000)), "same line of words here\n" * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "xx", "hot", "taken", -1) for i, t in enumerate(texts)]
    rows += [(4, texts[4], "xx", "hot", "taken", -1), (None, texts[0], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(20, i) for i in range(21, 60)] + [(60, 59), (70, 70), (None, 3)]
    got = {r[0]: r[1] for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 13)} | {i: 20 for i in range(21, 61)}
    assert components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, docs, texts, size):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = near_duplicate_groups(spark, docs, words=size).collect()
    assert len(got) == len(sets) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


@pytest.mark.parametrize("sorted_runs", [passages_module.SORTED_RUNS, 1])
def test_repeated_passages_match_string_counts(spark, docs, texts, monkeypatch, sorted_runs):
    """With few and with very many different runs around an anchor."""
    monkeypatch.setattr(passages_module, "SORTED_RUNS", sorted_runs)
    rows = [(t or "").encode() for t in texts] + [texts[4].encode(), texts[0].encode()]
    seen = Counter(b[i:i + 200] for b in rows for i in range(len(b) - 199))

    def rest(b: bytes) -> bytes:
        cut = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                cut[i:i + 200] = b"\1" * 200
        return bytes(x for x, c in zip(b, cut) if not c)

    got = remove_repeated_passages(spark, docs)
    assert got.columns == docs.columns + ["stripped"]
    for row in got.collect():
        b = (row.text or "").encode()
        assert bytes(row.stripped.kept) == rest(b)
        assert (row.stripped.n_bytes, row.stripped.n_removed) == (len(b), len(b) - len(rest(b)))


def test_shared_passage_is_one_group_and_its_first_place_stays(spark, docs):
    rows = [r for r in repeated_paragraphs(spark, docs).collect() if r.doc_id in (5, 6)]
    assert {r.doc_id for r in rows} == {5, 6}
    assert {r.kept for r in rows if r.doc_id == 6} == {False}


def test_short_sentences_and_unspaced_scripts_are_found_inside_shared_passages(spark):
    verse = "So it goes. We all fall down.\nWho knows? Nobody does.\nStill we sing. "
    chinese = "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed\u3002"
    rows = [(1, "Here is one way to begin this little text. " + verse + "Then came the rain and it all ended there."),
            (2, verse + "Something else stands behind the verse in this text."), (3, "\u6211" + "\u3002" + chinese), (4, chinese + "\u4f60"), (5, "So it goes. Quite another text follows on these words here.")]
    texts = dict(rows)
    got = repeated_paragraphs(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    parts = {(r.doc_id, texts[r.doc_id].encode()[r.start:r.start + r.size].decode().strip(), r.kept) for r in got}
    lines = ["So it goes.", "We all fall down.", "Who knows?", "Nobody does.", "Still we sing."]
    assert parts == {(d, line, d == 1) for d in (1, 2) for line in lines} | {(3, chinese, True), (4, chinese, False)}


def test_tokens_decode_to_the_text(spark, docs):
    got = with_text(spark, with_tokens(spark, docs)).collect()
    assert all(r.decoded == r.text and (r.token_ids is None) == (r.text is None) for r in got)


def test_quality_judges_every_row_and_keeps_other_columns(spark, docs, texts):
    got = judge_texts(spark, docs).collect()
    assert len(got) == len(texts) + 2 and {r.source for r in got} == {"hot", None}
    by_id = {r.doc_id: r.verdict for r in got}
    assert by_id[0].kept and by_id[0].n_words == 300
    assert by_id[7].base_failed and by_id[7].n_words == 0 and not by_id[7].kept
    assert by_id[17].base_failed and by_id[17].n_repeat_words == 150 and by_id[17].n_dup_lines == 29


def test_benchmark_items_are_found_whole_and_slightly_changed(spark):
    item, short, near = words(8, 50), words(9, 3), words(10, 70)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, " ".join(short)), (5, " ".join(near))], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, " ".join(words(11, 90) + item + words(12, 20)), 0), (2, "- " + ", ".join(item).upper(), 0), (3, None, 0), (4, "", 0),
        (5, " ".join(words(13, 5000)), 0), (6, " ".join(words(14, 9) + short), 0), (7, " ".join(near[:35] + ["new"] + near[36:]), 0),
        (8, " ".join(item[:25]), 0)], "doc_id long, text string, leaks int")
    got = {r.doc_id: [(m.item_id, m.first_word) for m in r.leaks] for r in find_benchmark_passages(spark, docs, benchmark).collect()}
    assert got == {1: [(1, 90)], 2: [(1, 0)], 3: [], 4: [], 5: [], 6: [(4, 9)], 7: [(5, 0)], 8: []}


def test_benchmark_items_are_found_without_their_last_words(spark):
    items = {n: words(20 + n, n) for n in (51, 100)}
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    docs = spark.createDataFrame([(51, " ".join(items[51][:50])), (100, " ".join(items[100][:90]))], "doc_id long, text string")
    got = {r.doc_id: [(m.item_id, m.first_word, m.similarity) for m in r.leaks] for r in find_benchmark_passages(spark, docs, benchmark).collect()}
    assert got == {51: [(51, 0, 46 / 47)], 100: [(100, 0, 86 / 96)]}


def test_languages_of_held_out_texts(spark):
    def text(letters: str, seed: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=5)) for _ in range(40))
    alphabets = {"first": "abcdefgh", "second": "mnopqrst", "third": "абвгд"}
    learn = [(text(letters, i), name) for name, letters in alphabets.items() for i in range(60)]
    asked = [(name, text(letters, 1000 + i)) for name, letters in alphabets.items() for i in range(10)]
    docs = spark.createDataFrame(asked + [("und", None), ("und", ""), ("und", "12 ...")], "want string, text string")
    got = identify_languages(spark, docs, spark.createDataFrame(learn + [(None, "first"), ("abc", None)], "text string, lang string")).collect()
    assert all(r.language.lang_pred == r.want and 0 <= r.language.score <= 1 for r in got)


@pytest.mark.parametrize("rows", [1, 2, 7, 40, 1000, 1013])
def test_permutation_visits_every_place_once_and_turns_back(spark, rows):
    a, b = domain(rows)
    assert rows <= a * b <= rows + 12
    numbers = spark.range(rows)
    there = numbers.select("id", permuted(numbers["id"], rows, 5).alias("to"))
    back = there.select("id", "to", permuted(there["to"], rows, 5, inverse=True).alias("back")).collect()
    assert sorted(r.to for r in back) == list(range(rows)) and all(r.id == r.back for r in back)


def test_shards_are_even_and_do_not_depend_on_partitions(spark, docs):
    narrow = docs.select("doc_id", "lang", "source")
    got = shuffled_shards(spark, narrow, 4).collect()
    assert max(Counter(r.shard for r in got).values()) - min(Counter(r.shard for r in got).values()) <= 1
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert Counter(map(tuple, got)) == Counter(map(tuple, shuffled_shards(spark, narrow.repartition(7), 4).collect()))


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicate_groups(spark, none), remove_repeated_passages(spark, none), repeated_paragraphs(spark, none),
                   with_tokens(spark, none), judge_texts(spark, none), shuffled_shards(spark, none.select("doc_id"), 3),
                   find_benchmark_passages(spark, none, benchmark)):
        assert result.count() == 0


@pytest.mark.parametrize("n", [50, 100, 200, 400])
def test_benchmark_items_with_a_phrase_rewritten_in_the_middle_are_found(n):
    phrase = (n - 4) // 9 - 4
    at = (n - phrase) // 2
    for seed in range(40):
        item = words(1000 + seed, n)
        text = words(2000, 30) + item[:at] + words(3000 + seed, phrase) + item[at + phrase:] + words(4000, 30)
        data, borders = column_bytes(pa.array([" ".join(text)], pa.large_string()))
        hashes, splits, _ = word_hashes(data, borders, PLAIN)
        found = search(Items([(1, " ".join(item))], 0.8), hashes, splits, 0.8)
        assert found[0, 0][0] >= 0.8 and found[0, 0][1] == 30


def best_total(scores: dict[str, float], text: str, unknown: float) -> float:
    """The highest sum of piece scores over all ways to cut a text."""
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        for n in range(1, min(end, 16) + 1):
            piece = text[end - n:end]
            score = scores.get(piece, unknown if n == 1 else -1e18)
            best[end] = max(best[end], best[end - n] + score)
    return best[-1]


@pytest.mark.parametrize("long_word", [0, 12, 10**9])
def test_tokens_have_the_best_total_score(monkeypatch, long_word):
    """With and without cutting long words; spaced, unspaced and repetitive texts."""
    monkeypatch.setattr(pieces_module, "LONG_WORD", long_word)
    vocabulary = read_vocabulary()
    model, pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary), pieces_module.Pieces(vocabulary)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    pick = random.Random(5)
    texts = [" ".join(words(80 + i, 15)) for i in range(10)] + ["".join(pick.choices("的一是不了人我在有他这为之大来以。，", k=60)) for _ in range(10)]
    texts += ["".join(pick.choices("etaoinshrdlu", k=80)) for _ in range(10)] + ["a" * 70, "=" * 50 + " the end", "the" * 20, ""]
    tokens, borders = pieces.encode(*column_bytes(pa.array(texts)))
    for text, lo, hi in zip(texts, borders, borders[1:]):
        spelled = [scores.get(model.id_to_piece(int(t))) for t in tokens[lo:hi]]
        found = "".join(model.id_to_piece(int(t)) for t in tokens[lo:hi])
        # A character that no piece has is spelled in bytes, and counts once.
        foreign = sum(c not in scores for c in text.replace(" ", "▁"))
        total = sum(s for s in spelled if s is not None) + foreign * pieces.unknown
        assert total == pytest.approx(best_total(scores, "▁" + text.replace(" ", "▁") if text else "", pieces.unknown)), found


def test_languages_without_labels_or_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² 12"), (2, None), (3, "word " * 50_000), (4, "x")], "doc_id long, text string").withColumn("language", F.lit(9))
    labelled = spark.createDataFrame([("one two three", "en"), ("eins zwei drei", "de")] * 20, "text string, lang string")
    got = {r.doc_id: r.language.lang_pred for r in identify_languages(spark, docs, labelled).collect()}
    assert got[1] == got[2] == "und" and got[3] in ("en", "de") and got[4] in ("en", "de")
    assert {tuple(r.language) for r in identify_languages(spark, docs, labelled.limit(0)).collect()} == {("und", 0.0)}
    assert identify_languages(spark, docs.limit(0), labelled).count() == 0
