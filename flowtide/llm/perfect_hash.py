"""Minimal perfect hashing: distinct 64-bit keys to the numbers 0, 1, 2, ... without gaps.

Every key picks a place in a bit array twice as long as there are keys. Keys that
are alone at their place set its bit; the others try again in a further, smaller
array, until none is left. A key's number is the count of set bits before its own.
Keys are dealt into parts by hash, so that parts can be built by different tasks and
laid behind one another as one function.
"""

from __future__ import annotations

import numpy as np

from flowtide.llm.text_arrays import mixed

PARTS = 512


def part_of(keys: np.ndarray) -> np.ndarray:
    """The part that each key belongs to."""
    return (mixed(keys.astype(np.uint64)) >> np.uint64(64 - 9)).astype(np.int64)


def _draw(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def build_part(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a part's distinct ``keys``: the lengths of its bit arrays, the arrays in a
    row as packed bytes, and the keys in the order of their numbers."""
    sizes, flags, ordered = [], [np.zeros(0, bool)], [keys[:0]]
    while len(keys):
        size = 2 * len(keys)
        place = (_draw(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        found = alone[place]
        ordered.append(keys[found][np.argsort(place[found])])
        sizes.append(size)
        flags.append(alone)
        keys = keys[~found]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(flags), bitorder="little"), np.concatenate(ordered)


class PerfectHash:
    """The function of several parts, given by number as ``build_part`` returns them."""

    def __init__(self, parts: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.sizes = np.zeros((max((len(s) for s, _ in parts.values()), default=0), PARTS), np.int64)
        self.starts = np.zeros_like(self.sizes)
        words, at = [np.zeros(1, np.uint64)], 64
        for part in sorted(parts):
            sizes, packed = parts[part]
            self.sizes[:len(sizes), part] = sizes
            self.starts[:len(sizes), part] = at + np.cumsum(sizes) - sizes
            words.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            at += 64 * len(words[-1])
        self.words = np.concatenate(words)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Keys that the function was not built for get the
        number of another key or -1."""
        out = np.full(len(keys), -1, np.int64)
        left, part = np.arange(len(keys)), part_of(keys)
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            left = left[sizes[part[left]] > 0]
            at = starts[part[left]] + (_draw(keys[left], level) % sizes[part[left]].astype(np.uint64)).astype(np.int64)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) != 0
            out[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            left = left[~hit]
        return out
