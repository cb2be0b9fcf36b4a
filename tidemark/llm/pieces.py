"""SentencePiece encoding by the best total piece score, and decoding, for many texts at once.

Texts are cut before each run of spaces, as no piece crosses such a border. Every distinct word of a
block is encoded once, together with all others of its length: hashes of all substrings are looked up
among the sorted hashes of the pieces, and one vectorised maximum per position picks the best way there.
Long words, as in scripts without spaces, are first cut wherever no piece crosses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.components import once
from tidemark.llm.tokenizer_quality import read_vocabulary
from tidemark.llm.words import column_bytes, mix, powers, row_groups
from tidemark.session import ship_package

SPACE = 0x2581
#: Stands for a literal U+2581 in a text, which no piece may match: decoding would make it a space.
LITERAL = 0x110000
#: Added to the lowest piece score for a character that no piece has.
PENALTY = 10.0
FILTER_BITS = 20
#: Bound the matrices of one step: code points of words to encode, and tokens to decode.
WORDS_AT_ONCE = 1 << 18
#: Words above this length are cut into parts that no piece crosses.
LONG_WORD = 12
TOKENS_AT_ONCE = 1 << 18


class Pieces:
    """A SentencePiece model's pieces, sorted by hash, and the bytes that each id stands for."""

    def __init__(self, vocabulary: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        size = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(chr(SPACE) in texts[i].lstrip(chr(SPACE)) for i in plain):
            raise ValueError("pieces that go on after a later space aren't supported")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in self.byte_ids):
            raise ValueError("the vocabulary needs a piece for every byte")
        self.longest = max(len(texts[i]) for i in plain)
        codes = np.zeros((len(plain), self.longest), np.int64)
        lengths = np.array([len(texts[i]) for i in plain])
        for k, i in enumerate(plain):
            codes[k, :lengths[k]] = list(map(ord, texts[i]))
        keys = prefix_codes(codes)[np.arange(len(plain)), lengths]
        keys = mix(keys + lengths.astype(np.uint64))
        order = np.argsort(keys)
        self.keys, self.codes, self.ids = keys[order], codes[order], np.array(plain)[order]
        self.scores = np.array([model.get_score(i) for i in plain])[order]
        self.unknown = self.scores.min() - PENALTY
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - FILTER_BITS)] = True
        values = [bytes([int(texts[i][3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else
                  " ⁇ ".encode() if model.is_unknown(i) else texts[i].replace(chr(SPACE), " ").encode() for i in range(size)]
        self.value_ends = np.cumsum([0, *map(len, values)])
        self.values = np.frombuffer(b"".join(values), np.uint8)

    def find(self, codes: np.ndarray, prefix: np.ndarray, length: int) -> np.ndarray:
        """Place among the sorted pieces of every substring of ``length``, or -1 (words x starts)."""
        starts = codes.shape[1] - length + 1
        keys = mix((prefix[:, length:] - prefix[:, :-length]) * powers(starts)[1] + np.uint64(length))
        out = np.full(keys.shape, -1)
        word, start = np.nonzero(self.filter[keys >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, keys[word, start]), len(self.keys) - 1)
        same = self.keys[at] == keys[word, start]
        word, start, at = word[same], start[same], at[same]
        for k in range(length):
            same = codes[word, start + k] == self.codes[at, k]
            word, start, at = word[same], start[same], at[same]
        out[word, start] = at
        return out

    def free_borders(self, codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Places inside words where no piece of several characters crosses: encoding the parts is encoding the word."""
        if not len(start):
            return start
        # The words in a row, each behind a character that no piece has.
        first = np.cumsum(length + 1) - length
        source = np.repeat(start - first, length + 1) + np.arange(length.sum() + len(length))
        row = np.where(np.isin(np.arange(len(source)), first - 1), LITERAL, codes[source])
        prefix = prefix_codes(row[None])
        change = np.zeros(len(row) + 1, np.int64)
        for n in range(2, min(self.longest, len(row)) + 1):
            at = np.flatnonzero(self.find(row[None], prefix, n)[0] >= 0)
            change[at + 1] += 1
            np.subtract.at(change, at + n, 1)
        free = np.cumsum(change)[:-1] == 0
        free[first - 1] = free[first] = False
        return source[free]

    def encode_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of equally long words (words x length), one after the other, and tokens per word."""
        words, length = codes.shape
        prefix = prefix_codes(codes)
        most = min(length, self.longest)
        found = [self.find(codes, prefix, n) for n in range(1, most + 1)]
        gains = [np.where(f >= 0, self.scores[f], -np.inf) for f in found]
        gains[0] = np.where(found[0] >= 0, gains[0], self.unknown)
        best = np.zeros((words, length + 1))
        back = np.zeros((words, length + 1), np.int64)
        for end in range(1, length + 1):
            ways = np.stack([best[:, end - n] + gains[n - 1][:, end - n] for n in range(min(end, most), 0, -1)])
            pick = ways.argmax(axis=0)
            best[:, end] = ways[pick, np.arange(words)]
            back[:, end] = min(end, most) - pick
        tokens, owner, order = [], [], []
        at, live = np.full(words, length), np.arange(words)
        while len(live):
            n = back[live, at[live]]
            start = at[live] - n
            piece = np.empty(len(live), np.int64)
            for size in np.unique(n):
                piece[n == size] = found[size - 1][live[n == size], start[n == size]]
            known = piece >= 0
            tokens.append(self.ids[piece[known]])
            owner.append(live[known])
            order.append(start[known] * 4)
            for word, place in zip(live[~known].tolist(), start[~known].tolist()):
                code = int(codes[word, place])
                for k, byte in enumerate(chr(SPACE if code == LITERAL else code).encode()):
                    tokens.append(self.byte_ids[byte:byte + 1])
                    owner.append(np.array([word]))
                    order.append(np.array([place * 4 + k]))
            at[live] = start
            live = live[start > 0]
        tokens, owner, order = map(np.concatenate, (tokens, owner, order))
        return tokens[np.lexsort((order, owner))], np.bincount(owner, minlength=words)

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the borders between texts."""
        texts = [data[lo:hi].tobytes().decode("utf-8", "replace") for lo, hi in zip(borders[:-1], borders[1:])]
        codes = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes = np.where(codes == SPACE, LITERAL, codes)
        codes[codes == 0x20] = SPACE
        firsts = np.cumsum([0, *(len(t) + 1 if t else 0 for t in texts)])
        opens = codes == SPACE
        opens[1:] &= ~opens[:-1]
        opens[firsts[:-1][np.diff(firsts) > 0]] = True
        start = np.flatnonzero(opens)
        length = np.diff(np.append(start, len(codes)))
        long = length > LONG_WORD
        start = np.sort(np.concatenate([start, self.free_borders(codes, start[long], length[long])]))
        length = np.diff(np.append(start, len(codes)))
        prefix = prefix_codes(codes[None])[0]
        key = mix((prefix[start + length] - prefix[start]) * powers(len(codes) + 1)[1][start] + length.astype(np.uint64))
        _, one, which = np.unique(key, return_index=True, return_inverse=True)
        parts, counts, places = [np.zeros(0, np.int64)], np.zeros(len(one), np.int64), np.zeros(len(one), np.int64)
        done = 0
        by_length = np.argsort(length[one], kind="stable")
        for group in np.split(by_length, np.flatnonzero(np.diff(length[one][by_length])) + 1) if len(one) else []:
            size = int(length[one[group[0]]])
            for at in range(0, len(group), max(1, WORDS_AT_ONCE // size)):
                part = group[at:at + max(1, WORDS_AT_ONCE // size)]
                tokens, n = self.encode_words(codes[start[one[part]][:, None] + np.arange(size)])
                counts[part], places[part] = n, done + np.cumsum(n) - n
                parts.append(tokens)
                done += len(tokens)
        flat, n = np.concatenate(parts), counts[which]
        tokens = flat[np.repeat(places[which] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        return tokens, np.concatenate([[0], np.cumsum(n)])[np.searchsorted(start, firsts)]

    def decode(self, tokens: np.ndarray, borders: np.ndarray) -> list[str]:
        """The texts of token ids; bytes that aren't UTF-8 become U+FFFD, and the first space goes."""
        n = self.value_ends[tokens + 1] - self.value_ends[tokens]
        ends = np.concatenate([[0], np.cumsum(n)])
        data = self.values[np.repeat(self.value_ends[tokens] - ends[:-1], n) + np.arange(ends[-1])].tobytes()
        return [data[ends[lo]:ends[hi]].decode("utf-8", "replace").removeprefix(" ") for lo, hi in zip(borders[:-1], borders[1:])]


def prefix_codes(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes along the rows of a matrix of code points."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(codes.shape[1])[0], axis=1, out=out[:, 1:])
    return out


def encoder(vocabulary: bytes):
    """A column function from text to token ids."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(vocabulary)
        for column in columns:
            data, borders = column_bytes(column)
            for lo, hi in row_groups(borders):
                tokens, splits = pieces.encode(data[borders[lo]:borders[hi]], borders[lo:hi + 1] - borders[lo])
                missing = pa.array(column[lo:hi].is_null().to_numpy(zero_copy_only=False))
                yield pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(tokens, pa.int32()), mask=missing)
    return once(F.arrow_udf(run, "array<int>"))


def decoder(vocabulary: bytes):
    """A column function from token ids to text."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(vocabulary)
        for column in columns:
            borders = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
            for lo, hi in row_groups(borders, TOKENS_AT_ONCE):
                part = column[lo:hi]
                texts = pieces.decode(part.flatten().to_numpy().astype(np.int64), borders[lo:hi + 1] - borders[lo])
                yield pa.array(texts, pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False))
    return once(F.arrow_udf(run, "string"))


def with_tokens(spark: SparkSession, docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """All rows of ``docs`` with ``token_ids``, whose pieces have the highest total score.

    Decoding gives back every text exactly, any character included: what no piece has is spelled in
    bytes. A null text has null ids, an empty one none; an existing column ``token_ids`` is replaced.
    """
    ship_package(spark)
    return docs.withColumn("token_ids", encoder(read_vocabulary(vocabulary))(F.col(f"`{text_col}`").cast("string")))


def with_text(spark: SparkSession, docs: DataFrame, tokens_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """All rows of ``docs`` with ``decoded``, the text of their token ids; null ids give null."""
    ship_package(spark)
    return docs.withColumn("decoded", decoder(read_vocabulary(vocabulary))(F.col(f"`{tokens_col}`")))
