"""Range asymmetric numeral system (rANS) coding of token ids with a static frequency table.

A block holds up to ``BLOCK`` ids, coded by ``LANES`` interleaved coders that share one stream of
32-bit words. Blocks are independent of each other, so numpy codes many side by side and any block
can be read alone, from its stored coder states.
"""

from __future__ import annotations

import numpy as np

LANES = 128
STEPS = 256
BLOCK = LANES * STEPS
SCALE = 20  # frequencies add up to 2 ** SCALE
LOW = np.uint64(1 << 31)


class Frequencies:
    """How often each id occurs, scaled; ids that never occur can't be coded."""

    def __init__(self, counts: np.ndarray):
        total = max(1, int(counts.sum()))
        scaled = np.where(counts > 0, np.maximum(1, counts * ((1 << SCALE) / total)), 0)
        scaled = scaled.astype(np.int64)
        # The most frequent ids take up what rounding left over or used too much.
        order = np.argsort(-scaled, kind="stable")
        gap = (1 << SCALE) - int(scaled.sum())
        for i in order:
            step = max(gap, 1 - int(scaled[i])) if gap < 0 else gap
            scaled[i] += step
            gap -= step
            if not gap:
                break
        self.size = scaled.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(scaled)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States of all coders (by block and lane), the words of all blocks, and words per block."""
    blocks = -(-len(ids) // BLOCK)
    filler = table.symbol[0]
    padded = np.full(blocks * BLOCK, filler, np.int64)
    padded[:len(ids)] = ids
    padded = padded.reshape(blocks, STEPS, LANES)
    states = np.full((blocks, LANES), LOW, np.uint64)
    words, owners = [], []
    numbers = np.broadcast_to(np.arange(blocks)[:, None], states.shape)
    for step in reversed(range(STEPS)):
        size, first = table.size[padded[:, step]], table.first[padded[:, step]]
        full = states >= size << np.uint64(63 - SCALE)
        words.append(states[full].astype(np.uint32))
        owners.append(numbers[full])
        states[full] >>= np.uint64(32)
        quotient = states // size
        states = (quotient << np.uint64(SCALE)) + (states - quotient * size) + first
    if not blocks:
        return states, np.zeros(0, np.uint32), np.zeros(0, np.int64)
    owner = np.concatenate(owners[::-1])
    order = np.argsort(owner, kind="stable")
    return states, np.concatenate(words[::-1])[order], np.bincount(owner, minlength=blocks)


def decode(states: np.ndarray, words: np.ndarray, counts: np.ndarray, length: int,
           table: Frequencies) -> np.ndarray:
    """The first ``length`` ids of the blocks."""
    states = states.copy()
    out = np.empty((len(states), STEPS, LANES), np.uint32)
    at = (np.cumsum(counts) - counts)[:, None]
    padded = np.append(words, np.uint32(0))
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(STEPS):
        slot = states & mask
        symbol = table.symbol[slot]
        out[:, step] = symbol
        states = table.size[symbol] * (states >> np.uint64(SCALE)) + slot - table.first[symbol]
        low = states < LOW
        taken = np.cumsum(low, axis=1)
        refill = padded[np.minimum(at + taken - 1, len(words))[low]]
        states[low] = (states[low] << np.uint64(32)) | refill
        at = at + taken[:, -1:]
    return out.reshape(-1)[:length]
