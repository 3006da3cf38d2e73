"""Texts as sequences over 64 character classes.

Letters keep their identity but not their case, digits share a class, and all
other characters are folded into the classes that are left. With so few symbols,
tables over short character sequences have a fixed largest size, whatever the
corpus holds.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
#: The class that stands before the first character of each text.
START = 0


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point."""
    points = np.arange(0x110000)
    table = (48 + points % 16).astype(np.uint8)  # 48 to 63: beyond ASCII
    table[:128] = 32 + points[:128] % 16  # 32 to 47: marks and controls
    for first in (ord("a"), ord("A")):
        table[first:first + 26] = np.arange(1, 27)
    table[ord("0"):ord("9") + 1] = 27
    table[[ord(c) for c in " \t\r"]] = 28
    table[ord("\n")], table[ord(".")], table[ord(",")] = 29, 30, 31
    return table


def text_classes(texts: list[bytes], lead: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts, each after ``lead`` start symbols, and where each text begins."""
    parts = [t.decode("utf-8", "replace") for t in texts]
    sizes = np.array([len(p) + lead for p in parts], np.int64)
    pad = "￿" * lead
    points = np.frombuffer("".join([pad + p for p in parts]).encode("utf-32-le", "replace"), np.uint32)
    classes = class_table()[points]
    starts = np.cumsum(sizes) - sizes
    for i in range(lead):
        classes[starts + i] = START
    return classes, starts


def class_grams(classes: np.ndarray, size: int) -> np.ndarray:
    """The number of each sequence of ``size`` classes, by its first position."""
    codes = classes.astype(np.int32)
    grams = codes[:len(codes) - size + 1].copy()
    for i in range(1, size):
        grams = grams << CLASS_BITS | codes[i:len(codes) - size + 1 + i]
    return grams
