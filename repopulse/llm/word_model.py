"""A Kneser-Ney model of word sequences, over tables that Spark partitions by hash.

Every word of every text is predicted from its context: the word before it or, after
frequent words, up to three words. (A frequent word alone says little, and its rows
would all meet in one task.) Word and context together are one 64-bit key. Rows meet by
that key: all words that follow a context are in one group, which counts them, derives
the discounts and scores the texts' own words. Only sums for each text go back.

The model backs off from sequences to single words, by the number of contexts that each
word follows, and from rare words to their spelling, by a character model. Listed words
and the character model have a largest size; the tables of sequences grow with the corpus.

No text vouches for itself: texts are in two halves by the hash of their content, and
each half is scored with the counts of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.tables import BATCH_ROWS, map_batches, store, trim_worker
from repopulse.llm.words import Words, characters, mix, split_words

#: Words with a count of their own below the sequences. All others are spelled.
LISTED = 65_000
#: Texts that a listed word occurs in at least.
LISTED_TEXTS = 10
#: A word is frequent if it makes up more than one in this many words.
FREQUENT_ONE_IN = 2000
#: Words in one group of contexts, and in one block of texts, about.
GROUP_WORDS = 2_000_000
BLOCK_WORDS = 1_000_000
#: Texts cut into words together; more of them take more memory.
SPLIT_TEXTS = 200
BLOCK_TEXTS = 1 << 15
#: Cells of a block that are handed to Spark together.
BATCH_CELLS = 10
#: Sequences are scored in so many rounds, each of which frees the disk space of its shuffle.
ROUNDS = 2
#: Bits of a hash by which listed words are looked up.
FIRST_BITS = 18
WORD_BITS = np.uint64(24)
#: Bits for the number of a listed word, at the end of sequences that are only counted.
NUMBER_BITS = np.uint64(16)
GRAM = np.dtype([("key", "<u8"), ("text", "<u2"), ("value", "<u2")])
TEXT = np.dtype([("key", "<i8"), ("bits", "<f8"), ("words", "<i8"), ("chars", "<i8")])
SUM = np.dtype([("text", "<u2"), ("bits", "<f4"), ("alone", "<f4")])
#: The most bits of a word alone: the largest number of two bytes.
MOST_BITS = 65_000.0
SCORES = "key long, bits double, alone double, words long, chars long"
CELLS = "block long, cell int, size long, grams binary, texts binary"


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken from counts of zero, one, two, and three or more, given all counts of a table."""
    ones, twos, threes, fours = (max(int((times == i).sum()), 1) for i in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    found = [0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.clip(found, 0, [0, 0.95, 1.9, 2.85])


def distinct(values: np.ndarray) -> np.ndarray:
    """Different values in order. Sorting is much faster here than ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


class Vocabulary:
    """Listed words by hash: which are frequent, and in how many contexts each occurs."""

    def __init__(self, hashes: np.ndarray, frequent: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.frequent = hashes[order], np.r_[False, frequent[order]]
        self.bits = np.zeros(len(hashes) + 1)
        #: Where the words with the same first bits begin, and the most words that share them.
        self.begins = np.searchsorted(self.hashes, np.arange(1 << FIRST_BITS, dtype=np.uint64) << np.uint64(64 - FIRST_BITS)).astype(np.int32)
        self.most = int(np.diff(self.begins, append=len(hashes)).max())
        self.hashes = np.r_[self.hashes, np.zeros(self.most + 1, np.uint64)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, from one; zero for words that are not listed."""
        at = self.begins[hashes >> np.uint64(64 - FIRST_BITS)]
        numbers = np.where(self.hashes[at] == hashes, at + 1, 0)
        for further in range(1, self.most):
            left = np.flatnonzero(numbers == 0)
            same = left[self.hashes[at[left] + further] == hashes[left]]
            numbers[same] = at[same] + further + 1
        return numbers

    def set_contexts(self, contexts: np.ndarray) -> None:
        """Bits of each listed word, and of all others together, from their numbers of contexts."""
        self.bits = -np.log2(np.maximum(contexts, 0.5) / max(contexts.sum(), 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the texts that they occur in and their occurrences."""
    for batch in batches:
        words = split_words(batch.column(0).to_pylist())
        found, at, times = np.unique(words.hashes, return_inverse=True, return_counts=True)
        pairs = distinct(at * batch.num_rows + words.texts) // max(batch.num_rows, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.bincount(pairs, minlength=len(found))), pa.array(times)], ["word", "texts", "times"]
        )


def list_words(texts: DataFrame) -> tuple[Vocabulary, int]:
    """The listed words of ``text``, and the number of all words."""
    counted = map_batches(texts.select("text"), _count_words, "word long, texts long, times long")
    words = store(counted.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("times").alias("times")), "words", frees=True)
    total = words.agg(F.sum("times")).first()[0] or 0
    top = words.where(F.col("texts") >= LISTED_TEXTS).orderBy(F.desc("texts"), "word").limit(LISTED).toPandas()
    return Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy() * FREQUENT_ONE_IN > total), total


def sequence_keys(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the key of context and word, and whether the word is its text's first."""
    before, was_frequent = words.hashes, frequent
    context, longer = np.zeros(len(before), np.uint64), np.ones(len(before), bool)
    for distance in (1, 2, 3):
        before, was_frequent = np.r_[np.uint64(0), before][:-1], np.r_[False, was_frequent][:-1]
        same = np.zeros(len(before), bool)
        same[distance:] = words.texts[distance:] == words.texts[:-distance]
        context = np.where(longer, mix(context + np.where(same, before, np.uint64(distance))), context)
        if distance == 1:
            first = ~same
        longer = longer & same & was_frequent
    return context >> WORD_BITS << WORD_BITS | words.hashes >> np.uint64(64 - 24), first


def _deal(
    frame: DataFrame, vocabulary: Vocabulary, groups: range, total: int,
    value: Callable[[Words, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """The words of ``text`` dealt to those ``groups`` of ``total`` that hold their contexts.

    ``value`` gives 16 bits for each chosen word, those of its bits alone. The first words of texts have no context;
    in the first round, their bits and the number of words go with the text's key. Without
    ``value``, nothing refers to the texts, and only equal sequences meet.
    """
    scores = value is not None

    def cells(block: int, grams: np.ndarray, texts: np.ndarray) -> Iterator[tuple]:
        if scores:  # order by the first bits of the keys, with the places in the last ones
            bits = np.uint64(len(grams).bit_length())
            order = grams["key"] >> bits
            order <<= bits
            order |= np.arange(len(grams), dtype=np.uint64)
            order.sort()
        else:
            order = distinct(grams["key"])
        ends = [*np.searchsorted(order, _first_keys(groups, total)), len(order)]
        for group, start, end in zip(groups, ends, ends[1:]):
            own = texts if group == groups[block % len(groups)] else texts[:0]
            if end > start or len(own):
                if scores:
                    cell = grams[order[start:end] & (np.uint64(1) << bits) - np.uint64(1)]
                else:
                    cell = np.zeros(end - start, GRAM)
                    cell["key"] = order[start:end]
                # Bytes of equal weight stand together, as those of sorted keys are alike.
                planes = cell.view(np.uint8).reshape(-1, GRAM.itemsize).T.tobytes()
                yield block, group, end - start, pa.compress(planes, "zstd", asbytes=True), own.tobytes()

    def batches_of(block: int, grams: list[np.ndarray], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """The cells of a block, whose parts are freed as soon as they are joined."""
        joined = np.concatenate(grams), np.concatenate(texts)
        grams.clear()
        for rows in batched(cells(block, *joined), BATCH_CELLS):
            yield _batch(rows, CELLS)
        del joined
        trim_worker()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, grams, texts, n_texts, n_grams = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in (b.slice(i, SPLIT_TEXTS) for b in batches for i in range(0, b.num_rows, SPLIT_TEXTS)):
            words = split_words(batch.column(0).to_pylist())
            keys = np.asarray(batch.column(1), np.int64)
            numbers = vocabulary.numbers(words.hashes)
            sequences, first = sequence_keys(words, vocabulary.frequent[numbers])
            own = np.zeros(len(keys), TEXT)
            own["key"] = keys
            if not scores:
                sequences = mix(sequences) >> NUMBER_BITS << NUMBER_BITS | numbers.astype(np.uint64)
            elif groups.start == 0:
                own["words"] = np.bincount(words.texts, minlength=len(keys))
                own["chars"] = np.bincount(words.texts, characters(words), len(keys))
                own["bits"][words.texts[first]] = value(words, numbers, np.flatnonzero(first)).view(np.float16)
            group = _group(sequences, total)
            chosen = np.flatnonzero(~first & (group >= groups.start) & (group < groups.stop))
            found = np.empty(len(chosen), GRAM)
            found["key"] = sequences[chosen]
            if scores:
                found["value"] = value(words, numbers, chosen)
                found["text"] = (n_texts + words.texts[chosen]) * 2 + (keys & 1)[words.texts[chosen]]
            grams.append(found)
            texts.append(own if scores else own[:0])
            n_texts, n_grams = n_texts + len(own), n_grams + len(found)
            if n_grams >= BLOCK_WORDS or n_texts > BLOCK_TEXTS - BATCH_ROWS:
                yield from batches_of(block, grams, texts)
                block, grams, texts, n_texts, n_grams = block + 1, [], [], 0, 0
        if texts:
            yield from batches_of(block, grams, texts)

    return map_batches(frame.select("text", "key"), task, CELLS)


def _group(keys: np.ndarray, total: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(total) >> np.uint64(24)).astype(np.int64)


def _first_keys(groups: range, total: int) -> np.ndarray:
    """The smallest key that each group can hold."""
    return np.array([-(-(group << 24) // total) << 40 for group in groups], np.uint64)


def _batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)], [name for name, _ in fields])


def _grams(cells: pa.Table) -> list[np.ndarray]:
    """The words of each cell."""
    sizes = cells.column("size").to_pylist()
    planes = [pa.decompress(g, n * GRAM.itemsize, "zstd", asbytes=True) for g, n in zip(cells.column("grams").to_pylist(), sizes)]
    return [np.frombuffer(p, np.uint8).reshape(GRAM.itemsize, -1).T.copy().view(GRAM).ravel() for p in planes]


def _count_contexts(cells: pa.Table) -> pa.Table:
    """In how many contexts of a group each listed word occurs; number zero is all others."""
    sequences = distinct(np.concatenate([g["key"] for g in _grams(cells)]))
    contexts = np.bincount((sequences & np.uint64(0xFFFF)).astype(np.int64))
    numbers = np.flatnonzero(contexts)
    return pa.table({"number": pa.array(numbers, pa.int64()), "contexts": pa.array(contexts[numbers], pa.int64())})


def sequence_bits(keys: np.ndarray, halves: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Bits of each word after its context, from the counts of the other half.

    ``lower`` are the bits of the word alone. All words after a context must be given.
    """
    if not len(keys):
        return np.zeros(0)
    order = np.argsort(keys)
    keys, halves = keys[order], halves[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    contexts = keys[new] >> WORD_BITS
    del keys
    gram = np.cumsum(new) - 1
    context = np.cumsum(np.r_[True, contexts[1:] != contexts[:-1]]) - 1
    del new, contexts
    chance = np.exp2(-lower[order].astype(float))
    for half in (0, 1):
        times = np.bincount(gram[halves != half], minlength=len(context))
        taken = discounts(times)[np.minimum(times, 3)]
        total = np.bincount(context, times)
        left = np.where(total > 0, np.bincount(context, taken) / np.maximum(total, 1), 1.0)
        known = (times - taken) / np.maximum(total, 1)[context]
        del times, taken
        own = np.flatnonzero(halves == half)
        chance[own] = known[gram[own]] + left[context[gram[own]]] * chance[own]
        del known, own
    del gram, context
    bits = np.empty(len(order))
    bits[order] = -np.log2(chance, out=chance)
    return bits


def _score_group(cells: pa.Table) -> pa.Table:
    """The bits of all words of a group of contexts, summed for each text of each block."""
    grams = np.concatenate(_grams(cells))
    alone = grams["value"].copy().view(np.float16)
    texts = grams["text"].copy()
    keys = grams["key"].copy()
    del grams
    bits = sequence_bits(keys, texts & 1, alone)
    sums, end = [], 0
    for size in cells.column("size").to_pylist():
        start, end = end, end + size
        found, at = np.unique(texts[start:end] >> 1, return_inverse=True)
        packed = np.empty(len(found), SUM)
        packed["text"], packed["bits"] = found, np.bincount(at, bits[start:end], len(found))
        packed["alone"] = np.bincount(at, alone[start:end], len(found))
        sums.append(packed.tobytes())
    return pa.table({"block": cells.column("block"), "sums": pa.array(sums, pa.binary()), "texts": cells.column("texts")})


def _score_block(groups: pa.Table) -> pa.Table:
    """The bits of each text of a block, over all groups of contexts."""
    texts = np.frombuffer(b"".join(groups.column("texts").to_pylist()), TEXT)
    sums = np.frombuffer(b"".join(groups.column("sums").to_pylist()), SUM)
    bits, alone = (texts["bits"] + np.bincount(sums["text"], sums[name], len(texts)) for name in ("bits", "alone"))
    return pa.table({"key": texts["key"].copy(), "bits": bits, "alone": alone, "words": texts["words"].copy(), "chars": texts["chars"].copy()})


def _trimmed(task: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``task`` on one group, after which its worker gives back the memory it no longer uses."""

    def run(group: pa.Table) -> pa.Table:
        try:
            return task(group)
        finally:
            trim_worker()

    return run


def _rounds(total: int) -> list[range]:
    """The groups of each round."""
    edges = [total * i // ROUNDS for i in range(ROUNDS + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def score_words(texts: DataFrame, train_spelling: Callable[[Vocabulary], object]) -> DataFrame:
    """``key, bits, alone, words`` for each different ``key`` of ``texts``.

    ``bits`` and ``alone`` are the mean bits per character, after the words' contexts and without them.

    ``texts`` has a binary ``text`` and a ``key`` that only equal texts share.
    ``train_spelling`` returns a model of the words that are not listed.
    """
    spark = texts.sparkSession
    vocabulary, n_words = list_words(texts)
    total = 1 + n_words // GROUP_WORDS

    counted = _deal(texts, vocabulary, range(total), total).groupBy("cell").applyInArrow(_trimmed(_count_contexts), "number long, contexts long")
    found = store(counted.groupBy("number").agg(F.sum("contexts").alias("contexts")), "contexts", frees=True).toPandas()
    contexts = np.zeros(len(vocabulary.bits))
    contexts[found["number"]] = found["contexts"]
    vocabulary.set_contexts(contexts)
    model = spark.sparkContext.broadcast((vocabulary, train_spelling(vocabulary)))

    def alone(words: Words, numbers: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Bits of each word without its context."""
        vocabulary, spelling = model.value
        bits = vocabulary.bits[numbers[chosen]]
        rare = np.flatnonzero(numbers[chosen] == 0)
        _, at, which = np.unique(words.hashes[chosen[rare]], return_index=True, return_inverse=True)
        bits[rare] += spelling.bits(spelled(words, chosen[rare[at]]))[which]
        return np.minimum(bits, MOST_BITS).astype(np.float16).view(np.uint16)

    scored = []
    for groups in _rounds(total):
        sums = _deal(texts, vocabulary, groups, total, alone).groupBy("cell").applyInArrow(_trimmed(_score_group), "block long, sums binary, texts binary")
        scored.append(store(sums.groupBy("block").applyInArrow(_trimmed(_score_block), SCORES), "scores", frees=True))
    every = scored[0]
    for more in scored[1:]:
        every = every.union(more)
    # Copies of a text add up in all sums.
    sums = every.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("bits", "alone", "words", "chars")], F.count("*").alias("rows"))
    mean = [F.round(F.col(c) / F.greatest("chars", F.lit(1)), 6).alias(c) for c in ("bits", "alone")]
    return sums.select("key", *mean, (F.col("words") * len(scored) / F.col("rows")).cast("long").alias("words"))


def spelled(words: Words, chosen: np.ndarray) -> list[bytes]:
    """The chosen words as they are written, each with a space that ends it."""
    return [words.data[a:b] + b" " for a, b in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())]
