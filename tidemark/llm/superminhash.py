"""SuperMinHash signatures of shingle sets, many documents at once, in numpy.

Every element visits the slots of the signature in an order of its own and offers each slot its
visit's rank plus a random fraction; a slot keeps the least offer. As an element's offers have
different ranks, slots are negatively correlated and estimates vary less than with independent hash
functions. A document is finished once every slot holds an offer below the next rank, so long
documents stop after a few visits per element.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mix

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, borders: np.ndarray, slots: int) -> np.ndarray:
    """Signatures (rows x slots, uint64) of the sets ``elements[borders[i]:borders[i + 1]]``.

    ``slots`` is a prime below 256: an element's visiting order steps through the slots by a stride
    of its own. Two rows agree in a slot with a probability equal to the sets' Jaccard similarity.
    A row without elements holds the largest value in every slot.
    """
    rows = len(borders) - 1
    out = np.full(rows * slots, np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(rows), np.diff(borders))
    seed = mix(elements + GOLDEN)
    slot = (seed % np.uint64(slots)).astype(np.int64)
    stride = ((seed >> np.uint64(20)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for rank in range(slots):
        if not len(row):
            break
        salt = np.uint64((rank + 1) * int(GOLDEN) % (1 << 64))
        offer = (mix(elements + salt) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(out, row * slots + slot, offer)
        slot += stride
        slot -= slots * (slot >= slots)
        if rank < 8 or rank % 8 == 0:
            open_rows = (out.reshape(rows, slots).max(axis=1) >> np.uint64(56)) > rank
            go_on = open_rows[row]
            if not go_on.all():
                row, slot, stride, elements = row[go_on], slot[go_on], stride[go_on], elements[go_on]
    return out.reshape(rows, slots)


def band_keys(signature: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One 64-bit key per band (rows x bands), from ``width`` slots each and the band's number."""
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands)).copy()
    for k in range(width):
        key = mix(key * GOLDEN + signature[:, k * bands:(k + 1) * bands])
    return key
