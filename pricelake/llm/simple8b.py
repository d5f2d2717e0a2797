"""Simple-8b: unsigned integers packed in 64-bit words, a varying count in each.

The top four bits of a word select how many integers it holds and how wide they are; the other
60 bits hold them, first integer lowest. Values of more than 60 bits don't occur (token ids
have 32 at most), but a value wider than ``WIDEST`` is written as an escape: a word of its own.
Integers are packed in blocks that start on a word, so that blocks decode independently.
"""

from __future__ import annotations

import numpy as np

#: Integers in a word and bits of each, by selector; selector 15 is the escape: one raw integer.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 30, 0, 60])
WIDEST = 30
BLOCK = 1024


def _fitting(values: np.ndarray) -> np.ndarray:
    """For each position the first selector whose integers all fit, were a word to start there."""
    size = len(values)
    width = np.frexp(values.astype(np.float64))[1].astype(np.int8)
    selector = np.where(width > WIDEST, 15, 13).astype(np.int8)
    widest = width.copy()  # of the next 1, 2, 3... integers
    for choice in range(12, -1, -1):
        count, before = int(COUNTS[choice]), int(COUNTS[choice + 1])
        if count > size:
            break
        for ahead in range(before, count):
            np.maximum(widest[: size - ahead], width[ahead:], out=widest[: size - ahead])
        fits = widest[: size - count + 1] <= WIDTHS[choice]
        if not fits.any():
            break
        selector[: size - count + 1][fits] = choice
    return selector


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) and, for each block of BLOCK integers, the number of words before it."""
    values = np.ascontiguousarray(values, np.uint64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    if int(values.max()) >> 60:
        raise ValueError("Simple-8b holds integers of up to 60 bits")
    blocks = -(-len(values) // BLOCK)
    selector = _fitting(values)
    counts = COUNTS[selector]
    at = np.arange(blocks, dtype=np.int64) * BLOCK  # every block's next integer
    ends = np.minimum(at + BLOCK, len(values))
    starts, owners, chosen = [], [], []
    live = np.arange(blocks)
    while len(live):
        here = at[live]
        pick, room = selector[here], ends[live] - here
        over = counts[here] > room  # the word would run into the next block
        if over.any():
            pick = pick.copy()
            pick[over] = [_last_fit(values[h : h + r]) for h, r in zip(here[over], room[over])]
        starts.append(here)
        owners.append(live)
        chosen.append(pick)
        at[live] = here + COUNTS[pick]
        live = live[at[live] < ends[live]]
    start, owner, pick = (np.concatenate(x) for x in (starts, owners, chosen))
    order = np.argsort(start, kind="stable")
    start, owner, pick = start[order], owner[order], pick[order].astype(np.int64)
    words = np.where(pick == 15, 15, pick).astype(np.uint64) << np.uint64(60)
    for choice in np.unique(pick):
        mine = np.flatnonzero(pick == choice)
        for k in range(COUNTS[choice]):
            words[mine] |= values[start[mine] + k] << np.uint64(k * WIDTHS[choice])
    offsets = np.searchsorted(owner, np.arange(blocks)).astype(np.uint32)
    return words, offsets


def _last_fit(values: np.ndarray) -> int:
    """The selector that takes most of the few integers left in a block."""
    for choice in range(14):
        count = COUNTS[choice]
        if count <= len(values) and int(values[:count].max()) < 1 << int(WIDTHS[choice]):
            return choice
    return 15


def decode(words: np.ndarray) -> np.ndarray:
    """The integers of whole blocks of words, in order."""
    pick = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[pick]
    start = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for choice in np.unique(pick):
        mine = np.flatnonzero(pick == choice)
        mask = np.uint64((1 << int(WIDTHS[choice])) - 1)
        for k in range(COUNTS[choice]):
            out[start[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[choice])) & mask
    return out
