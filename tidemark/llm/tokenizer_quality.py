"""Quality rules for texts: length and repetition limits, then tokeniser fertility bands.

A public vocabulary spends about the same number of tokens on every ordinary text of a language.
Texts that cost clearly more or fewer characters a token, that fall back to bytes, or whose tokens
are clearly less varied than in other texts of their length are rejected.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import once, written
from tidemark.llm.words import IS_SPACE, column_bytes, mix, row_groups, word_hashes
from tidemark.session import ship_package

VOCABULARY = "piece_bpe_32k.model"
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 8
#: Texts measured at once; more text means fewer words that are tokenised again.
BLOCK_BYTES = 1 << 23

BASE_FAILED = "r.verdict.n_words < 20 or 100 * r.verdict.n_repeat_words > 30 * r.verdict.n_words"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, entropy double, script string")


def read_vocabulary(path: str | None = None) -> bytes:
    """A SentencePiece model's bytes, by default of the public one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def script_of(text: bytes) -> str:
    """The script most of the text's letters are in, as Unicode names it; empty without letters."""
    letters = Counter(ch for ch in text.decode("utf-8", "replace") if ch.isalpha())
    scripts: Counter = Counter()
    for ch, n in letters.items():
        scripts[unicodedata.name(ch, "OTHER").split(" ")[0].split("-")[0]] += n
    return min(scripts, key=lambda s: (-scripts[s], s), default="")


def repeated_words(hashes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Per row, how many words lie in a window of eight words that the row holds more than once."""
    n = len(hashes)
    if n < WINDOW:
        return np.zeros(len(splits) - 1, np.int64)
    row = np.repeat(np.arange(len(splits) - 1), np.diff(splits))
    window = mix(row[:n - WINDOW + 1].astype(np.uint64) + np.uint64(1))
    for k in range(WINDOW):
        window = mix(window + hashes[k:n - WINDOW + 1 + k])
    inside = np.flatnonzero(row[:n - WINDOW + 1] == row[WINDOW - 1:])
    _, which, counts = np.unique(window[inside], return_inverse=True, return_counts=True)
    start = inside[counts[which] > 1]
    change = np.bincount(start, minlength=n + WINDOW) - np.bincount(start + WINDOW, minlength=n + WINDOW)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:n] > 0)])
    return covered[splits[1:]] - covered[splits[:-1]]


def token_measures(model: sentencepiece.SentencePieceProcessor, data: np.ndarray, hashes: np.ndarray,
                   splits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte tokens and entropy of the tokens (bits) per row; each distinct word is tokenised once."""
    rows = len(splits) - 1
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    text = data.tobytes()
    ends = np.append(starts[1:], len(text))
    words = [text[starts[i]:ends[i]].split(None, 1)[0].decode("utf-8", "replace") for i in first]
    pieces = model.encode(words, num_threads=1) if words else []
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter((t for p in pieces for t in p), np.int64, lengths.sum())
    offset = np.cumsum(lengths) - lengths
    n = lengths[which]
    tokens = flat[np.repeat(offset[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    row = np.repeat(np.repeat(np.arange(rows), np.diff(splits)), n)
    is_byte = np.fromiter((model.is_byte(i) for i in range(model.get_piece_size())), bool)
    key, count = np.unique(row * model.get_piece_size() + tokens, return_counts=True)
    total = np.bincount(row, minlength=rows)
    owner = key // model.get_piece_size()
    share = count / total[owner]
    return total, np.bincount(row, is_byte[tokens], minlength=rows), np.bincount(owner, -share * np.log2(share), minlength=rows)


def text_measures(vocabulary: bytes):
    """A column function of (text, language): the measures of MEASURES for every text."""
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        for text, language in columns:
            data, borders = column_bytes(text)
            parts = [_measure(model, data[borders[lo]:borders[hi]], borders[lo:hi + 1] - borders[lo], language[lo:hi])
                     for lo, hi in row_groups(borders, BLOCK_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], _struct())
    return once(F.arrow_udf(run, MEASURES))


def _struct() -> pa.StructType:
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    return pa.struct([(name, kinds[kind]) for name, kind in (m.split() for m in MEASURES.split(", "))])


def _measure(model, data: np.ndarray, borders: np.ndarray, language: pa.Array) -> pa.StructArray:
    hashes, splits, starts = word_hashes(data, borders)
    tokens, byte_tokens, entropy = token_measures(model, data, hashes, splits, starts)
    chars = ((data & 0xC0) != 0x80) & ~IS_SPACE[data]
    symbols = SYMBOLS[data]
    word_chars, n_symbols, duplicates, scripts = [], [], [], []
    for lo, hi, known in zip(borders[:-1], borders[1:], language.is_valid().to_pylist()):
        text = data[lo:hi].tobytes()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        duplicates.append(len(lines) - len(set(lines)))
        word_chars.append(np.count_nonzero(chars[lo:hi]))
        n_symbols.append(np.count_nonzero(symbols[lo:hi]))
        scripts.append(None if known else script_of(text))
    per_token = np.maximum(tokens, 1)
    values = [np.diff(splits), word_chars, n_symbols, duplicates, repeated_words(hashes, splits), tokens,
              np.array(word_chars) / per_token, byte_tokens / per_token, entropy, scripts]
    return pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, _struct())], fields=list(_struct()))


def judge_texts(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                carry: list[str] | None = None, vocabulary: str | None = None, width: float = 7.5,
                least_width: float = 0.05, least_bits: float = 0.45, least_bytes: float = 0.1) -> DataFrame:
    """``carry`` columns of every row (all by default) and a struct ``verdict``.

    The struct holds the measures, ``base_failed`` (under 20 words, or over 30 % of the words in
    eight-word windows that repeat in the text) and ``kept``. Bands are learned from all rows with
    words, per language, or per script where the language is null:

    - characters per token within ``width`` usual deviations of the group's median, where deviations
      shrink with the root of the token count, and at least ``least_width`` of the median;
    - share of byte tokens at most ``least_bytes`` over the group's median, with the same allowance;
    - token entropy at most ``width`` usual deviations, and at least ``least_bits``, under the
      median of the group's texts of about the same length (a factor of two).

    A null or empty text has zero words and fails the base rules. An existing column ``verdict``
    is replaced. Repeated rows are judged alike.
    """
    ship_package(spark)
    measure = text_measures(read_vocabulary(vocabulary))
    columns = [c for c in (docs.columns if carry is None else carry) if c != "verdict"]
    rows = written(spark, docs.withColumn("verdict", measure(F.col(text_col).cast("string"), F.col(lang_col).cast("string")))
                   .select(*columns, F.struct("verdict.*", F.coalesce(F.col(lang_col), "verdict.script").alias("band")).alias("verdict")), "quality")
    m = rows.select("verdict.*").filter("n_tokens > 0").withColumn("size", F.expr("cast(log2(n_tokens) as int)"))
    middle = written(spark, m.groupBy("band").agg(
        F.percentile_approx("chars_per_token", 0.5).alias("chars_mid"), F.percentile_approx("byte_share", 0.5).alias("bytes_mid")), "quality-bands")
    by_size = written(spark, m.groupBy("band", "size").agg(F.percentile_approx("entropy", 0.5).alias("entropy_mid")), "quality-bands")
    spread = m.join(middle, "band").join(by_size, ["band", "size"]).groupBy("band").agg(
        F.percentile_approx(F.expr("abs(chars_per_token - chars_mid) * sqrt(n_tokens)"), 0.5).alias("chars_dev"),
        F.percentile_approx(F.expr("abs(byte_share - bytes_mid) * sqrt(n_tokens)"), 0.5).alias("bytes_dev"),
        F.percentile_approx(F.expr("abs(entropy - entropy_mid)"), 0.5).alias("entropy_dev"))
    bands = written(spark, by_size.join(middle, "band").join(spread, "band"), "quality-bands")
    same = F.expr("r.verdict.band = b.band and cast(log2(r.verdict.n_tokens) as int) = b.size")
    return rows.alias("r").join(bands.alias("b"), same, "left").select(
        *[F.col(f"r.`{c}`") for c in columns], F.expr(f"""
        named_struct(
            'n_words', r.verdict.n_words, 'word_chars', r.verdict.word_chars, 'n_symbols', r.verdict.n_symbols,
            'n_dup_lines', r.verdict.n_dup_lines, 'n_repeat_words', r.verdict.n_repeat_words,
            'chars_per_token', r.verdict.chars_per_token, 'byte_share', r.verdict.byte_share,
            'entropy', r.verdict.entropy, 'band', r.verdict.band,
            'base_failed', {BASE_FAILED},
            'kept', not ({BASE_FAILED}) and coalesce(
                abs(r.verdict.chars_per_token - chars_mid)
                    <= greatest({least_width} * chars_mid, {width} * chars_dev / sqrt(r.verdict.n_tokens))
                and r.verdict.byte_share - bytes_mid
                    <= greatest({least_bytes}, {width} * bytes_dev / sqrt(r.verdict.n_tokens))
                and entropy_mid - r.verdict.entropy <= greatest({least_bits}, {width} * entropy_dev), true))""").alias("verdict"))
