"""Texts as sequences of words, each word as a 64-bit hash.

Words are what stands between white space. A to Z count as lower case. All texts of a
batch are cut and hashed at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C13 | 3)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
POWERS = np.cumprod(np.r_[np.uint64(1), np.full((1 << 16) - 1, BASE)])
INVERSE_POWERS = np.cumprod(np.r_[np.uint64(1), np.full((1 << 16) - 1, BASE_INVERSE)])
SPACES = b" \t\n\v\f\r"


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SPACES)] = 0
    return values


BYTE_VALUES = _byte_values()


class Words(NamedTuple):
    """The words of some texts: hash, text number, and first and last byte in ``data``."""

    data: bytes
    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def split_words(texts: list[bytes]) -> Words:
    """All words of ``texts``, in order."""
    data = b" ".join([*texts, b""])
    values = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(values, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Each byte counts BASE to the power of its place, so differences of running sums give the words.
    for first in range(0, len(data), len(POWERS)):
        part = values[first:first + len(POWERS)]
        part *= POWERS[:len(part)]
        part *= np.uint64(pow(int(BASE), first, 1 << 64))
    sums = np.cumsum(values, out=values)  # the same before a word and at the space before it
    hashes = sums[ends - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
    places = starts // len(POWERS)
    shifts = np.array([pow(int(BASE_INVERSE), len(POWERS) * i, 1 << 64) for i in range(len(data) // len(POWERS) + 1)], np.uint64)
    hashes *= INVERSE_POWERS[starts - places * len(POWERS)] * shifts[places]
    lasts = np.cumsum([len(t) + 1 for t in texts])
    sizes = np.diff(np.searchsorted(starts, lasts), prepend=0)
    return Words(data, mix(hashes), np.repeat(np.arange(len(texts)), sizes), starts, ends)


def characters(words: Words) -> np.ndarray:
    """The number of characters of each word."""
    begun = np.r_[0, np.cumsum(np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80)]
    return begun[words.ends] - begun[words.starts]
