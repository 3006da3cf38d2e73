"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Every text gets a 64-bit fingerprint: bit b is set when more than half of its
word shingles have bit b set in their hash. Documents whose fingerprints differ
in at most ``radius`` bits are linked, and linked documents form groups.

**Candidates.** Fingerprints are split into ``radius + 2`` blocks. Two that
differ in at most ``radius`` bits agree on at least two blocks, so each distinct
fingerprint goes into one bucket per pair of blocks, and no link is missed. A
bucket that is too large for one task is dealt into parts, and every pair of
parts is compared somewhere.

**Comparison.** A task stores the fingerprints of its buckets as 64 vertical bit
planes. Shifting the planes by d compares every fingerprint with the d-th after
it, 64 pairs in one machine word. Differing bits are added up in carry-save
counters, a few planes at a time, and words whose pairs all exceed the radius
drop out before the next planes are read.

A bucket returns a spanning forest of its links, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import free_worker, map_batches, prepare, read_table
from repopulse.operators.graph import component_links

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Fingerprints of one bucket that are compared together; larger buckets are dealt into such parts.
PART_SIZE = 1024
#: Bucket rows that a task gathers before it compares them.
GATHERED_ROWS = 100_000
#: Bit planes added up between two looks at which pairs are still within the radius.
PLANES_AT_ONCE = 8
#: Links kept in memory before they are folded into a spanning forest.
FOLDED_LINKS = 500_000


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``size`` words, repeats included; of the whole text if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1:].tolist()
    shingles = (joined[a:b] for a, b in zip(starts, ends))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(ends))


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes; zero if there are none."""
    octets = hashes.view(np.uint8).reshape(-1, 8)
    # Bytes hold the sums of up to 255 rows, which adds 64 bits at a time.
    counts = np.zeros(64, np.int64)
    for at in range(0, len(octets), 255):
        counts += np.add.reduce(np.unpackbits(octets[at:at + 255], axis=1), axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one more column, ``_fingerprint`` (long); a null text has fingerprint zero."""
    prepare(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts):
        free_worker()
        return texts.map(lambda t: fingerprint(shingle_hashes(t or b"", shingle_words)))

    return docs.withColumn("_fingerprint", fingerprints(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def _exceeds(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose three-bit count is greater than ``radius``."""
    greater, equal = np.zeros_like(ones), ~np.zeros_like(ones)
    for weight, plane in ((4, fours), (2, twos), (1, ones)):
        if radius & weight:
            equal &= plane
        else:
            greater |= equal & plane
            equal &= ~plane
    return greater


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints of one bucket that differ in at most ``radius`` (up to 7) bits.

    ``ends`` holds the end of each fingerprint's bucket; a bucket's rows are neighbours.
    """
    count = len(prints)
    words = count // 64 + 1
    bits = np.zeros((64, 2 * words * 64), np.uint8)
    bits[:, :count] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1).T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    left = ends - np.arange(count)  # rows of the bucket from here on
    for distance in range(1, int(left.max(initial=1))):
        lanes = np.zeros(words * 64, np.uint8)
        lanes[:count] = left > distance
        alive = np.packbits(lanes, bitorder="little").view(np.uint64)
        at = np.flatnonzero(alive)
        alive = alive[at]
        skip, shift = divmod(distance, 64)
        ones, twos, fours, more = (np.zeros(len(at), np.uint64) for _ in range(4))
        for first in range(0, 64, PLANES_AT_ONCE):
            block = planes[first:first + PLANES_AT_ONCE]
            other = block[:, at + skip] >> np.uint64(shift)
            if shift:
                other |= block[:, at + skip + 1] << np.uint64(64 - shift)
            for differs in block[:, at] ^ other:
                carry = ones & differs
                ones ^= differs
                carry, twos = twos & carry, twos ^ carry
                carry, fours = fours & carry, fours ^ carry
                more |= carry
            alive &= ~(more | _exceeds(ones, twos, fours, radius))
            kept = alive != 0
            if not kept.all():
                at, alive, ones, twos, fours, more = (x[kept] for x in (at, alive, ones, twos, fours, more))
            if not len(at):
                break
        if len(at):
            word, lane = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i = at[word] * 64 + lane
            yield i, i + distance


def spanning_forest(count: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` positions, the smallest one that the links connect it with."""
    root = np.arange(count)

    def fold(pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
        a, b = (np.concatenate(x) for x in zip(*pairs))
        while True:
            x, y = root[a], root[b]
            differ = x != y
            if not differ.any():
                return
            a, b = a[differ], b[differ]
            np.minimum.at(root, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
            while (root[root] != root).any():
                root[:] = root[root]

    waiting, size = [], 0
    for pair in links:
        waiting.append(pair)
        size += len(pair[0])
        if size > FOLDED_LINKS:
            fold(waiting)
            waiting, size = [], 0
    if waiting:
        fold(waiting)
    return root


def _bucket_links(radius: int):
    """A task over rows ``bucket, fingerprint`` in bucket order that returns links between fingerprints."""

    def compare(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        sizes = np.diff(np.r_[starts, len(buckets)])
        ends = np.repeat(starts + sizes, sizes)
        root = spanning_forest(len(prints), close_pairs(prints, ends, radius))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[root[linked]].view(np.int64))], ["src", "dst"]
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append([column.to_numpy() for column in batch.columns])
            size += batch.num_rows
            if size >= GATHERED_ROWS:
                buckets, prints = (np.concatenate(x) for x in zip(*waiting))
                whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
                if whole:
                    yield compare(buckets[:whole], prints[:whole].view(np.uint64))
                waiting, size = [[buckets[whole:], prints[whole:]]], size - whole
        if size:
            buckets, prints = (np.concatenate(x) for x in zip(*waiting))
            yield compare(buckets, prints.view(np.uint64))

    return task


def block_masks(radius: int) -> list[int]:
    """One mask for each pair of the ``radius + 2`` blocks, as signed 64-bit integers."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct fingerprints, ``_fingerprint``.
    """
    keys = F.array(*[
        F.xxhash64(F.lit(i), F.col("_fingerprint").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(block_masks(radius))
    ])
    bucketed = prints.select("_fingerprint", F.explode(keys).alias("_key"))
    shared = bucketed.groupBy("_key").agg(F.count("*").alias("_size")).where("_size > 1")
    parts = F.ceil(F.col("_size") / PART_SIZE).cast("int")
    part = F.pmod(F.xxhash64("_fingerprint", F.lit("part")), F.col("_parts")).cast("int")
    dealt = (
        bucketed.join(shared.select("_key", parts.alias("_parts")), "_key")
        .withColumn("_part", part)
        .withColumn("_other", F.explode(F.expr("sequence(0, _parts - 1)")))
        .select(
            F.xxhash64("_key", F.least("_part", "_other"), F.greatest("_part", "_other")).alias("_bucket"),
            "_fingerprint",
        )
    )
    return map_batches(
        dealt.repartition("_bucket").sortWithinPartitions("_bucket"), _bucket_links(radius), "src long, dst long"
    )


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``_fingerprint, _group``: every distinct fingerprint with the smallest one of its group."""
    links = component_links(fingerprint_links(prints, radius))
    return prints.join(links, F.col("_fingerprint") == F.col("node"), "left").select(
        "_fingerprint", F.coalesce("component", "_fingerprint").alias("_group")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the group of near duplicates of every document.

    ``component_id`` is the smallest ``doc_id`` of the group. Texts without a word
    have fingerprint zero and are linked like any other. Null ids get a group too;
    it is null only if all of its ids are. Repeated rows are kept, in one group.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    prepare(docs.sparkSession)
    marked = with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words).select(
        "doc_id", "_fingerprint"
    ).checkpoint()
    distinct = marked.groupBy("_fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint()
    groups = distinct.join(fingerprint_groups(distinct.select("_fingerprint"), radius), "_fingerprint")
    smallest = groups.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = groups.join(smallest, "_group").select("_fingerprint", "component_id")
    return marked.join(named, "_fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Groups whose ids are all null keep one of their rows. Ties, such as repeated
    rows, are broken by text. Rows keep all of their columns.
    """
    prepare(docs.sparkSession)
    marked = with_fingerprints(docs, shingle_words)
    # One row for each distinct fingerprint: its smallest id, with the text that goes with it.
    best = marked.groupBy("_fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"))).alias("_best")
    ).checkpoint()
    groups = fingerprint_groups(best.select("_fingerprint"), radius)
    winners = groups.join(best, "_fingerprint").groupBy("_group").agg(
        F.min(F.struct("_best", "_fingerprint")).alias("_winner")
    ).select("_winner._best")
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text")))
    return rows.join(winners, F.col("_row") == F.col("_best"), "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def near_duplicate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
