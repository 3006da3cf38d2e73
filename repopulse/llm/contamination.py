"""Find and remove benchmark passages in training texts.

A benchmark item is known by its windows of ten consecutive words, letter case and
punctuation aside. An item with fewer words is one window. A word of a training text is
hit if it lies in an occurrence of any item's window.

**Hash set.** The items' windows become a sorted array of 64-bit hashes, which every
task gets as a broadcast. Its size is bounded: a benchmark with more text than
``block_bytes`` is dealt into blocks, and the texts are scanned once for each block. A
very long item is cut into overlapping parts, so that no window is lost.

**Scan.** A task hashes all windows of its texts at once. Word hashes and window hashes
are differences of running sums, so a window costs the same whatever its length. Texts
are hashed in slices that end between two words.

**Verification.** Every window whose hash is known is compared with the item's words, so
a chance collision of hashes never marks a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import free_worker, map_batches, prepare, read_table, store

WINDOW_WORDS = 10
#: Item text that one broadcast hash set covers.
BLOCK_BYTES = 16_000_000
#: Words of one part of a long item.
PART_WORDS = 100_000
#: Bytes of text that are hashed at once.
SLICE_BYTES = 1 << 20

#: Letters, digits and all bytes beyond ASCII form words; capitals count as small letters.
FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

LEAK_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
LEAK_SCHEMA = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: long, end: long>>>"


class RollingHash:
    """Hashes of any run of values, from one running sum (modulo 2^64)."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            steps = np.repeat(np.array([[self.base], [self.inverse]], np.uint64), 2 * size, axis=1)
            steps[:, 0] = 1
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each start and end."""
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.inverses[starts]


class Words:
    """The words of one buffer of folded text: where they lie, and their hashes."""

    BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    letters, windows = RollingHash(0x9E3779B97F4A7C15), RollingHash(0xC2B2AE3D27D4EB4F)

    def __init__(self, folded: bytes):
        self.folded = folded
        data = np.frombuffer(folded, np.uint8)
        parts = [self._slice(data, a, b) for a, b in self._slices(folded)]
        self.starts, self.ends, self.hashes = (
            np.concatenate([p[i] for p in parts] or [np.zeros(0, t)]) for i, t in enumerate((np.int64, np.int64, np.uint64))
        )

    @staticmethod
    def _slices(folded: bytes) -> Iterator[tuple[int, int]]:
        at = 0
        while at < len(folded):
            end = folded.find(b" ", at + SLICE_BYTES)
            end = len(folded) if end < 0 else end
            yield at, end
            at = end

    def _slice(self, data: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = data[first:last]
        edges = np.flatnonzero(np.diff(part != 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        return starts + first, ends + first, self.letters.runs(self.BYTE_VALUES[part], starts, ends)

    def window_hashes(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` words."""
        starts = np.arange(max(len(self.hashes) - size + 1, 0))
        return self.windows.runs(self.hashes, starts, starts + size)

    def window(self, word: int, size: int) -> bytes:
        """The words of one window, one space apart."""
        return b" ".join(self.folded[self.starts[word]:self.ends[word + size - 1]].split())


class WindowSet:
    """The windows of a block of benchmark items: for each length, sorted hashes and who has them."""

    def __init__(self, ids: list[str | None], texts: list[bytes], size: int):
        self.ids, self.texts = ids, texts
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for item, text in enumerate(texts):
            words = Words(text)
            length = min(size, len(words.starts))
            if length:
                hashes = words.window_hashes(length)
                at = words.starts[:len(hashes)], words.ends[length - 1:]
                found.setdefault(length, []).append((hashes, np.full(len(hashes), item), *at))
        self.by_length = {}
        for length, rows in found.items():
            hashes, items, starts, ends = map(np.concatenate, zip(*rows))
            order = np.argsort(hashes, kind="stable")
            self.by_length[length] = hashes[order], items[order], starts[order], ends[order]

    def occurrences(self, words: Words, text_of_word: np.ndarray) -> Iterator[tuple[int, int, set[str | None]]]:
        """Every window of a text that an item has: first word, length, and the ids of its items."""
        for length, (hashes, items, starts, ends) in self.by_length.items():
            seen = words.window_hashes(length)
            at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
            same_text = text_of_word[:len(seen)] == text_of_word[length - 1:]
            hits = np.flatnonzero((hashes[at] == seen) & same_text)
            verified: dict[bytes, set[str | None]] = {}
            for word in hits.tolist():
                window = words.window(word, length)
                if window not in verified:
                    equal = range(at[word], np.searchsorted(hashes, seen[word], "right"))
                    verified[window] = {
                        self.ids[items[i]] for i in equal if self.texts[items[i]][starts[i]:ends[i]] == window
                    }
                if verified[window]:
                    yield word, length, verified[window]


def scan(texts: list[bytes], known: WindowSet, earlier: list[dict | None]) -> pa.Array:
    """What each text shares with the items, added to what ``earlier`` blocks found in it."""
    words = Words(b" ".join(t.translate(FOLDED) for t in texts))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(words.starts, bounds)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    items: list[set[str]] = [set(e["items"]) if e else set() for e in earlier]
    hit = np.zeros(len(words.starts) + 1, np.int64)  # +1 where a window starts, -1 behind its end
    for text, found in enumerate(earlier):
        for span in found["spans"] if found else ():
            a, b = np.searchsorted(words.starts, [span["start"] + bounds[text], span["end"] + bounds[text]])
            hit[a] += 1
            hit[b] -= 1
    for word, length, ids in known.occurrences(words, text_of_word):
        hit[word] += 1
        hit[word + length] -= 1
        items[text_of_word[word]] |= ids - {None}
    is_hit = np.cumsum(hit)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(is_hit)])
    new_text = np.diff(text_of_word, prepend=-1) != 0
    opens = np.flatnonzero(is_hit & (new_text | ~np.concatenate([[False], is_hit])[:-1]))
    closes = np.flatnonzero(is_hit & np.concatenate([new_text[1:] | ~is_hit[1:], [True]])[:len(is_hit)])
    shift = bounds[text_of_word[opens]]
    spans = pa.StructArray.from_arrays(
        [pa.array(words.starts[opens] - shift), pa.array(words.ends[closes] - shift)], fields=list(LEAK_TYPE.field("spans").type.value_type)
    )
    return pa.StructArray.from_arrays([
        pa.array(np.diff(first), pa.int64()), pa.array(np.diff(before[first]), pa.int64()),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, first), pa.int32()), spans),
    ], fields=list(LEAK_TYPE))


def _item_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The words of each item, long ones in parts that overlap by all but one word of a window."""
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = (text or b"").translate(FOLDED).split()
            last = max(len(words) - size + 1, 1) if words else 0
            rows += [(item, b" ".join(words[a:min(a + PART_WORDS, last) + size - 1])) for a in range(0, last, PART_WORDS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["item", "words"]
        )


def _leak_finder(known: Broadcast):
    @F.arrow_udf(LEAK_SCHEMA)
    def leaks(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        free_worker()
        return scan(texts.to_pylist(), known.value, earlier.to_pylist())

    return leaks


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a column ``_leak``: what each text shares with the items of ``benchmark``.

    Its fields are ``n_words``, ``n_hit`` (words inside an occurring window), ``items`` (the
    sorted ids, as text, of the items whose windows occur) and ``spans`` (runs of hit words,
    as byte places in the UTF-8 text).

    ``docs`` needs ``text``, and ``benchmark`` needs ``item_id`` and ``text``; other columns
    stay as they are, but for one named ``_leak``. Null and empty texts have no words and no hits, and null or wordless
    items match nothing. Rows of one ``item_id`` are one item. An item without id marks
    words, but isn't listed. Repeated documents are marked alike. Texts of any length are
    scanned whole. Empty tables give no rows or no hits.
    """
    spark = prepare(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    parts = store(map_batches(items, lambda b: _item_parts(b, window), "item string, words binary").distinct(), "benchmark")
    total = parts.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(-(-total // block_bytes), 1)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    found: Column = F.lit(None).cast(LEAK_SCHEMA)
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).toArrow()
        known = WindowSet(rows.column("item").to_pylist(), rows.column("words").to_pylist(), window)
        leaks = _leak_finder(spark.sparkContext.broadcast(known))
        if block:  # one hash set at a time in a worker
            docs = store(docs, "leaks")
            found = F.col("_leak")
        docs = docs.withColumn("_leak", leaks(text, found))
    return docs


def cut_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the passages they share with ``benchmark``; a text keeps all its other bytes.

    ``options`` are those of :func:`mark_leaks`.
    """

    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
            edges = [0, *(e for s in cut or () for e in (s["start"], s["end"])), len(text or b"")]
            kept.append(None if text is None else b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace"))
        return pa.array(kept, pa.string())

    marked = mark_leaks(docs, benchmark, **options)
    return marked.withColumn("text", rest(F.col("text").cast("binary"), F.col("_leak.spans"))).select(*docs.columns)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window with ``benchmark``; ``options`` as in :func:`mark_leaks`."""
    return mark_leaks(docs, benchmark, **options).where("_leak.n_hit = 0").select(*docs.columns)


def find_corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of the corpus is in the benchmark, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leak = F.col("_leak")
    return mark_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", leak["n_words"].alias("n_words"), leak["n_hit"].alias("n_hit"),
        F.size(leak["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leak["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (leak["n_hit"] > 0).alias("contaminated"),
    )
