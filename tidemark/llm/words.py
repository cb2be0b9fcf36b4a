"""Words, lines and their 64-bit hashes for whole Arrow columns of text, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes are polynomial in the word's bytes modulo 2^64, taken from prefix sums, so one pass
over a block of bytes hashes every word in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLOCK = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Lower case, and a space for every ASCII character that is no letter or digit.
PLAIN = np.where(np.isin(np.arange(256), np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)[None])
                 | (np.arange(256) > 127) | ((np.arange(256) >= 65) & (np.arange(256) < 91)), LOWER, 0x20).astype(np.uint8)

_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for positions 0 to n - 1."""
    if not _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(max(n, BLOCK + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """H of length n + 1 with H[j] - H[i] = sum of (byte + 1) * BASE^k over i <= k < j."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=out[1:])
    return out


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and its row borders (rows + 1); null counts as empty."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def row_groups(borders: np.ndarray, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes each; a longer row stands alone."""
    row, rows = 0, len(borders) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(borders, borders[row] + most, side="right")) - 1)
        yield row, end
        row = end


def word_hashes(data: np.ndarray, borders: np.ndarray, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, in order, the number of words before each row border, and each word's first byte.

    ``table`` maps each byte before words are told apart. The bytes are worked through in blocks that end at a word's end, so memory stays bounded by the
    block, the longest word and eight bytes a word.
    """
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    breaks = np.zeros(len(data) + 1, bool)
    breaks[borders] = True
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not (IS_SPACE[data[end]] or breaks[end]):  # a word stays whole
            end += 1
        part = data[at:end] if table is None else table[data[at:end]]
        solid = np.zeros(len(part) + 2, bool)
        solid[1:-1] = ~IS_SPACE[part]
        starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | breaks[at:end]))
        ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | breaks[at + 1:end + 1])) + 1
        prefix = prefix_hashes(part)
        hashes.append(mix((prefix[ends] - prefix[starts]) * powers(len(part) + 1)[1][starts]))
        firsts.append(starts + at)
        at = end
    starts = np.concatenate(firsts)
    return np.concatenate(hashes), np.searchsorted(starts, borders), starts


def shingles(hashes: np.ndarray, splits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles per row as sorted hashes, and the borders of the rows.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    rows = len(splits) - 1
    counts = np.diff(splits)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(rows), n)
    first = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + splits[:-1][row]
    out = np.zeros(len(row), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    left = counts[row] - (first - splits[:-1][row])
    for k in range(size):
        out = mix(out * BASE + np.where(left > k, padded[first + k], np.uint64(0)) + np.uint64(k + 1))
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[new], np.searchsorted(row[new], np.arange(rows + 1))
