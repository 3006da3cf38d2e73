"""Remove every byte that lies in a long string repeated anywhere in the corpus.

A *window* is a string of ``length`` bytes. All windows that start at more than
one place, in one document or in several, are found exactly, in three steps:

1. **Meet.** Each window is filed under the smallest hash among its 64-byte
   substrings. Equal windows have equal hashes, wherever they stand. Neighbouring
   windows mostly share their hash, so one row stands for a run of about 70.
   Runs whose hash occurs once hold nothing repeated; runs whose whole string
   occurs twice or more are repeated throughout.
2. **Compare.** The remaining runs, mostly the edges of repeated passages, are
   compared as text. A task sorts the suffixes of its runs and derives common
   prefixes from the Burrows-Wheeler transform: intervals of suffixes are
   extended backward breadth first, which yields the borders between suffixes
   that share 0, 1, 2, ... bytes. It stops at ``length``: suffixes without a border
   between them by then start with the same window. Hashes under which very
   many different runs meet go another way: their windows are counted by hash.
3. **Remove.** Repeated windows are joined to the texts and cut out.

Texts are known by a digest of their bytes, so copies share one set of results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import map_batches, prepare, read_table, store

REPEAT_BYTES = 200
#: Bytes of the substrings whose smallest hash files a window. A power of two from 16.
GRAM_BYTES = 64
#: Bits of a run's place that hold its number of windows; the rest hold its first byte.
RUN_BITS = 10
#: Different runs under one hash up to which they are compared as text in one task.
COMPARED_RUNS = 4000
#: Bytes of text that a task sorts at once.
SORTED_BYTES = 2_000_000
#: Rows that a task looks at together when it searches for equal neighbours.
GATHERED_ROWS = 100_000

RUN_SCHEMA = "anchor long, content long, text_key binary, place long, copies int"
PLACE_SCHEMA = "anchor long, text_key binary, place long, known boolean"


def gram_hashes(data: np.ndarray, size: int = GRAM_BYTES) -> np.ndarray:
    """A 64-bit hash of every substring of ``size`` bytes, doubling the hashed length step by step."""
    hashes = data.astype(np.uint64)
    for bytes_ in (1, 2, 4):
        hashes = hashes[:-bytes_] | hashes[bytes_:] << np.uint64(8 * bytes_)
    covered = 8
    while covered < size:
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        hashes = hashes[:-covered] * np.uint64(0xD6E8FEB86659FD93) + hashes[covered:]
        covered *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:-(width - size)], values[width - size:]) if width > size else values


def window_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows filed under one hash, for texts that lie one after the other in ``data``.

    Returns each run's first window, its number of windows and its hash.
    """
    starts = np.r_[0, ends[:-1]]
    long_enough = ends - starts >= length
    if not long_enough.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = gram_hashes(data)
    least = sliding_minimum(grams, length - GRAM_BYTES + 1)
    inside = np.zeros(len(least) + 1, np.int32)
    np.add.at(inside, starts[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    # A run also ends after its substring with the smallest hash: if that one follows again, as in
    # periodic text, equal windows are then in different runs, which meet like any others.
    passed = grams[:len(least) - 1] == least[:-1]
    border = np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | passed]
    border[starts[long_enough]] = True
    first = np.flatnonzero(border)
    count = np.diff(np.r_[first, len(least)])
    kept = inside[first]
    return first[kept], count[kept], least[first[kept]]


def _runs_of_texts(length: int):
    """A task over ``text_key, text`` that returns the runs of all texts.

    Runs that are equal within a batch are known to be repeated. One of them goes
    on to meet the other batches (``copies`` > 1), the others are final (``copies``
    0) and are spread by their text, so a passage that very many documents share
    doesn't gather in one task.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            keys = batch.column(0)
            joined = b"".join(texts)
            ends = np.cumsum([len(t) for t in texts])
            first, count, anchor = window_runs(np.frombuffer(joined, np.uint8), ends, length)
            stops = (first + count + length - 1).tolist()
            content = np.fromiter(
                (xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), stops)), np.uint64, len(first)
            )
            order = np.lexsort((content, anchor))
            first, count, anchor, content = (x[order] for x in (first, count, anchor, content))
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])][:len(first)]
            copies = np.zeros(len(first), np.int32)
            heads = np.flatnonzero(new)
            copies[heads] = np.diff(np.r_[heads, len(first)])
            owner = np.searchsorted(ends, first, side="right")
            spread = np.where(copies == 0, content * np.uint64(31) + first.astype(np.uint64), anchor)
            starts = np.r_[0, ends[:-1]] if len(ends) else ends
            yield pa.RecordBatch.from_arrays([
                pa.array(spread.view(np.int64)), pa.array(content.view(np.int64)), keys.take(pa.array(owner)),
                pa.array((first - starts[owner]) << RUN_BITS | count), pa.array(copies),
            ], ["anchor", "content", "text_key", "place", "copies"])

    return task


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over runs in order of hash and content: keep what is repeated, or may be.

    ``known`` runs are repeated throughout. Rows with an ``anchor`` are to be
    compared as text: one for each different run under a hash that has several.
    """
    before = None  # hash of the different run before these rows

    def judge(rows: pa.Table, after: int | None) -> pa.RecordBatch:
        nonlocal before
        anchor, content, copies = (rows.column(i).to_numpy() for i in (0, 1, 4))
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])]
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        known = np.add.reduceat(copies, heads)[group] > 1
        at = anchor[heads]
        same = at[1:] == at[:-1]
        several = np.r_[before is not None and at[0] == before, same] | np.r_[same, after is not None and at[-1] == after]
        compared = new & several[group]
        before = int(at[-1])
        kept = np.flatnonzero(known | compared)
        return pa.RecordBatch.from_arrays([
            pa.array(anchor[kept], mask=~compared[kept]), rows.column(2).take(pa.array(kept)).combine_chunks(),
            rows.column(3).take(pa.array(kept)).combine_chunks(), pa.array(known[kept]),
        ], ["anchor", "text_key", "place", "known"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        final = batch.filter(pc.equal(batch.column(4), 0))
        if final.num_rows:
            yield pa.RecordBatch.from_arrays([
                pa.nulls(final.num_rows, pa.int64()), final.column(2), final.column(3),
                pa.array(np.ones(final.num_rows, bool)),
            ], ["anchor", "text_key", "place", "known"])
        waiting.append(batch.filter(pc.greater(batch.column(4), 0)))
        if sum(b.num_rows for b in waiting) >= GATHERED_ROWS:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            anchor, content = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            last = np.flatnonzero((anchor != anchor[-1]) | (content != content[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0  # the last run's copies may go on
            if whole:
                yield judge(rows.slice(0, whole), int(anchor[-1]))
            waiting = rows.slice(whole).to_batches()
    if sum(b.num_rows for b in waiting):
        yield judge(pa.Table.from_batches(waiting).combine_chunks(), None)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffix array, by sorting on twice as many symbols from round to round."""
    size = len(symbols)
    key = symbols.astype(np.int64)
    covered = 1
    for _ in range(2):  # pack four symbols into the first key
        key = key << (9 * covered) | np.r_[key[covered:], np.zeros(covered, np.int64)][:size]
        covered *= 2
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.int64)
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        key = rank * (size + 1) + np.r_[rank[covered:], np.zeros(covered, np.int64)][:size]
        covered *= 2


def prefix_borders(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` symbols with the one before it in ``order``.

    Starts from the interval of all suffixes, which share nothing. Extending an
    interval backward by a symbol gives the suffixes that begin with that symbol
    and go on like the interval; where it ends, a border is found whose common
    prefix is one longer. Each border is found once, shortest prefixes first.
    """
    size = len(symbols)
    transform = symbols[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    back = np.empty(size, np.int64)
    back[by_symbol] = np.arange(size)  # where the suffix one symbol longer stands
    # Places with the same symbol are linked, to find each symbol's first and last place in an interval.
    grouped = transform[by_symbol]
    same = grouped[1:] == grouped[:-1]
    previous, following = np.full(size, -1), np.full(size, size)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    border = np.zeros(size + 1, bool)
    border[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        widths = high - low
        place = np.arange(widths.sum()) + np.repeat(low - np.cumsum(widths) + widths, widths)
        new_low = back[place[previous[place] < np.repeat(low, widths)]]
        new_high = back[place[following[place] >= np.repeat(high, widths)]] + 1
        # Both come by interval; within one, sorting pairs each symbol's first place with its last.
        new_low.sort()
        new_high.sort()
        fresh = ~border[new_high]
        low, high = new_low[fresh], new_high[fresh]
        border[high] = True
        if not len(high):
            break
    return border


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """For texts joined with one separator each: which positions start a window that occurs twice."""
    # Separators are 1 and the end is 0: only a symbol of its own at the end keeps suffixes in order.
    symbols = np.ones(sum(len(t) + 1 for t in texts) + 1, np.int16)
    symbols[-1] = 0
    at = 0
    for text in texts:
        symbols[at:at + len(text)] = np.frombuffer(text, np.uint8)
        symbols[at:at + len(text)] += 2
        at += len(text) + 1
    order = suffix_order(symbols)
    border = prefix_borders(symbols, order, length)
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = ~(border[:-1] & border[1:])
    return repeated


def _compare(length: int):
    """A task over ``anchor, text_key, place, known, run`` in order of hash that finds repeated windows."""

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        repeated = repeated_starts([r[4] for r in rows], length)
        keys, places, at = [], [], 0
        for _, key, place, known, run in rows:
            count = place & ((1 << RUN_BITS) - 1)
            if not known:
                found = np.flatnonzero(np.diff(np.r_[False, repeated[at:at + count], False].astype(np.int8)))
                for a, b in zip(found[::2].tolist(), found[1::2].tolist()):
                    keys.append(key)
                    places.append(((place >> RUN_BITS) + a) << RUN_BITS | b - a)
            at += len(run) + 1
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(places, pa.int64())], ["text_key", "place"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, anchor = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_BYTES and row[0] != anchor:
                    yield judge(waiting)
                    waiting, size = [], 0
                anchor = row[0]
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield judge(waiting)

    return task


def _single_windows(length: int):
    """A task that lists the hash of every window of the given runs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, hashes = [], [], []
            for _, key, place, _, run in zip(*(c.to_pylist() for c in batch.columns)):
                for i in range(place & ((1 << RUN_BITS) - 1)):
                    keys.append(key)
                    places.append(((place >> RUN_BITS) + i) << RUN_BITS | 1)
                    hashes.append(xxhash.xxh3_128_digest(run[i:i + length]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(places, pa.int64()), pa.array(hashes, pa.binary())],
                ["text_key", "place", "window"],
            )

    return task


def text_key(text: Column) -> Column:
    """A digest that stands for a text."""
    return F.unhex(F.md5(text))


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``text_key, place``: all repeated windows of ``texts`` (``text_key, text``), as runs."""
    runs = map_batches(texts, _runs_of_texts(length), RUN_SCHEMA)
    ordered = runs.repartition("anchor").sortWithinPartitions("anchor", "content")
    met = store(map_batches(ordered, _meet, PLACE_SCHEMA), "repeated-runs")
    compared = met.where("anchor is not null")
    crowded = compared.groupBy("anchor").agg(F.count("*").alias("_runs")).where(F.col("_runs") > COMPARED_RUNS)
    by_text = compared.join(crowded, "anchor", "left").groupBy("text_key").agg(
        F.collect_list(F.struct("anchor", "place", "known", F.col("_runs").isNotNull().alias("crowded"))).alias("_runs")
    )
    first = F.shiftright("run.place", RUN_BITS)
    count = F.col("run.place").bitwiseAND((1 << RUN_BITS) - 1)
    with_text = store(
        texts.join(by_text, "text_key")
        .dropDuplicates(["text_key"])
        .select("text_key", "text", F.explode("_runs").alias("run"))
        .select(
            "run.anchor", "text_key", "run.place", "run.known",
            F.substring("text", (first + 1).cast("int"), (count + length - 1).cast("int")).alias("run_text"),
            "run.crowded",
        ),
        "compared-runs",
    )
    columns = ["anchor", "text_key", "place", "known", "run_text"]
    ordered = with_text.where("not crowded").select(columns).repartition("anchor").sortWithinPartitions("anchor")
    found = map_batches(ordered, _compare(length), "text_key binary, place long")
    windows = map_batches(
        with_text.where("crowded").select(columns), _single_windows(length), "text_key binary, place long, window binary"
    )
    twice = windows.groupBy("window").agg(F.count("*").alias("_times")).where("_times > 1")
    return met.where("known").select("text_key", "place").union(found).union(
        windows.join(twice, "window").select("text_key", "place")
    )


def without_spans(text: bytes, places: list[int] | None, length: int) -> tuple[bytes, int]:
    """The text without the windows at ``places``, and the number of separate stretches removed."""
    if not places:
        return text, 0
    kept, spans, end = [], 0, -1
    for place in sorted(places):
        start = place >> RUN_BITS
        if start > end:
            kept.append(text[max(end, 0):start])
            spans += 1
        end = max(end, start + (place & ((1 << RUN_BITS) - 1)) + length - 1)
    kept.append(text[end:])
    return b"".join(kept), spans


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` with a column ``_kept``: struct of ``text`` (binary), ``n_bytes`` and ``n_spans``.

    ``text`` is what is left of the document's UTF-8 bytes. Null texts count as
    empty. Matches never cross documents, and repeated rows are copies of each
    other. Rows keep all of their columns. ``length`` is under 1024 bytes.
    """
    if length >= 1 << RUN_BITS:
        raise ValueError(f"length must be under {1 << RUN_BITS} bytes")
    prepare(docs.sparkSession)
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(text_key(content).alias("text_key"), content.alias("text"))
    places = repeated_windows(texts, length).groupBy("text_key").agg(F.collect_set("place").alias("_places"))

    @F.pandas_udf("text binary, n_bytes long, n_spans long")
    def cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [(*without_spans(t, p if p is None else p.tolist(), length), len(t)) for t, p in zip(text, found)]
        return pd.DataFrame({"text": [r[0] for r in rows], "n_bytes": [r[2] for r in rows], "n_spans": [r[1] for r in rows]})

    keyed = docs.withColumn("_text_key", text_key(content))
    joined = keyed.join(places, keyed["_text_key"] == places["text_key"], "left")
    return joined.select(*[keyed[c] for c in docs.columns], cut(F.coalesce(keyed["text"].cast("binary"), F.lit(b"")), "_places").alias("_kept"))


def readable_text(kept: Column) -> Column:
    """Bytes as text, without the rest of characters that a cut went through."""

    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t.decode("utf-8", "ignore"))

    return decode(kept)


def remove_repeats_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 200 bytes takes from each document of the corpus."""
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.col("_kept.n_bytes").alias("n_bytes"),
        (F.col("_kept.n_bytes") - F.octet_length("_kept.text")).alias("n_removed"),
        F.col("_kept.n_spans").alias("n_spans"),
        F.sha2("_kept.text", 256).alias("kept_sha256"),
    )
