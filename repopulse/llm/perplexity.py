"""Quality rules: simple counts, and the surprise of a model of word sequences.

The model (:mod:`repopulse.llm.word_model`) is trained on the whole corpus. Words that are
too rare to be listed are spelled by a character model: an interpolated Kneser-Ney model
with three discounts for each order, over sequences of four character classes. As there
are 64 classes, it has at most 64^4 entries however many words there are.

A document's surprise is the mean number of bits per word. Each language has
its own lower and upper limit, and documents outside them are rejected: noise and words
in no order lie above, and text that repeats itself lies below. The limits follow from the
narrowest interval that holds half of the language's documents. Junk lies outside that
interval and can't widen it much, even if a third of the documents are junk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.symbols import CLASS_BITS, CLASSES, class_grams, text_classes
from repopulse.llm.tables import free_worker, map_batches, prepare, read_table, store
from repopulse.llm.word_model import Vocabulary, discounts, score_words, spelled
from repopulse.llm.words import split_words

ORDER = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How far a language's limits lie outside its narrowest half, in widths of that half.
LIMIT_WIDTHS = 2.0
#: Bits added to that, divided by the root of the number of documents: few of them may lie close by chance.
CHANCE_BITS = 0.3
#: Languages up to which their limits are sent to every executor.
BROADCAST_LANGUAGES = 10_000
#: Characters whose probabilities are looked up together.
LOOKED_UP = 100_000
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, end = Counter(runs), 0
        for i, run in enumerate(runs):
            if times[run] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words), len(b"".join(words).translate(None, CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
    )


def _count_grams(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """All sequences of ORDER classes in the words of a partition that are not listed, with their counts."""
    grams, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
    for batch in batches:
        words = split_words(batch.column(0).to_pylist())
        rare = spelled(words, np.flatnonzero(vocabulary.numbers(words.hashes) == 0))
        if not rare:
            continue
        classes, starts = text_classes(rare, ORDER - 1)
        whole = np.ones(len(classes), bool)
        for i in range(ORDER - 1):  # sequences that run into the next text
            whole[np.maximum(starts[1:] - 1 - i, 0)] = False
        found, times = np.unique(class_grams(classes, ORDER)[whole[:len(classes) - ORDER + 1]], return_counts=True)
        both = np.union1d(grams, found)
        sums = np.zeros(len(both), np.int64)
        sums[np.searchsorted(both, grams)] = counts
        sums[np.searchsorted(both, found)] += times
        grams, counts = both, sums
    yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array(counts)], ["gram", "times"])


class NgramModel:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        tables = [(grams[order], counts[order])]
        for size in range(ORDER - 1, 0, -1):
            # Lower orders count how many different classes a sequence follows.
            tables.append(np.unique(tables[-1][0] & (CLASSES ** size - 1), return_counts=True))
        #: Bits of each sequence that was looked up before.
        self.known_bits: np.ndarray | None = None
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for keys, times in reversed(tables):
            taken = discounts(times)[np.minimum(times, 3)]
            contexts, at = np.unique(keys >> CLASS_BITS, return_inverse=True)
            total = np.bincount(at, times)
            left = np.maximum(np.bincount(at, taken), 1e-6) / total
            below = self.probability(keys & (CLASSES ** len(self.levels) - 1)) if self.levels else 1 / CLASSES
            self.levels.append((keys, (times - taken) / total[at] + left[at] * below, contexts, left))

    def probability(self, grams: np.ndarray, level: int | None = None) -> np.ndarray:
        """The probability of each sequence's last class after the others."""
        level = len(self.levels) if level is None else level
        if level == 0:
            return np.full(len(grams), 1 / CLASSES)
        keys, known, contexts, left = self.levels[level - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = known[at]
        new = np.flatnonzero(keys[at] != grams)
        if len(new):
            context = grams[new] >> CLASS_BITS
            where = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where(contexts[where] == context, left[where], 1.0)
            found[new] = weight * self.probability(grams[new] & (CLASSES ** (level - 1) - 1), level - 1)
        return found

    def bits(self, words: list[bytes]) -> np.ndarray:
        """Bits of the spelling of each word."""
        if not words:
            return np.zeros(0)
        if self.known_bits is None:
            self.known_bits = np.full(CLASSES ** ORDER, np.nan, np.float16)
        classes, starts = text_classes(words, ORDER - 1)
        bits = np.zeros(len(classes) - ORDER + 2)
        for at in range(0, len(bits) - 1, LOOKED_UP):
            grams = class_grams(classes[at:at + LOOKED_UP + ORDER - 1], ORDER)
            found = self.known_bits[grams]
            new = np.flatnonzero(np.isnan(found))
            found[new] = self.known_bits[grams[new]] = -np.log2(self.probability(grams[new]))
            bits[at + 1:at + 1 + len(grams)] = found
        np.cumsum(bits, out=bits)
        return bits[np.r_[starts[1:], len(classes)] - ORDER + 1] - bits[starts]


def train_spelling(texts: DataFrame, vocabulary: Vocabulary) -> NgramModel:
    """A model of the spelling of all words that ``vocabulary`` doesn't list."""
    counted = map_batches(texts.select("text"), lambda batches: _count_grams(batches, vocabulary), "gram long, times long")
    table = counted.groupBy("gram").agg(F.sum("times").alias("times")).toPandas()
    if not len(table):
        return NgramModel(np.zeros(1, np.int64), np.ones(1, np.int64))
    return NgramModel(table["gram"].to_numpy(), table["times"].to_numpy())


def language_limits(scored: DataFrame) -> DataFrame:
    """``_language, _highest, _rare`` from the ``_language``, ``_surprise`` and ``_alone`` of documents.

    ``_highest`` is the upper limit of the surprise; ``_rare`` has both limits of the words alone.
    """

    def limits(quantiles: str) -> Column:
        halves = F.transform(F.sequence(F.lit(0), F.lit(49)), lambda i: F.struct(
            (F.get(quantiles, i + 51) - F.get(quantiles, i)).alias("width"), F.get(quantiles, i).alias("low"), F.get(quantiles, i + 51).alias("high")
        ))
        half = F.array_min(halves)
        margin = LIMIT_WIDTHS * half["width"] + CHANCE_BITS / F.sqrt("_n")
        return F.struct((half["low"] - margin).alias("lowest"), (half["high"] + margin).alias("highest"))

    hundredths = [i / 100 for i in range(101)]
    spread = scored.groupBy("_language").agg(
        F.percentile_approx("_surprise", hundredths, 10000).alias("_bits"), F.percentile_approx("_alone", hundredths, 10000).alias("_rarity"),
        F.count("*").alias("_n"),
    )
    return spread.select("_language", limits("_bits")["highest"].alias("_highest"), limits("_rarity").alias("_rare"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_quality``: the counts, ``surprise``, ``base_failed`` and ``kept``.

    Documents with under 50 words, or with over half of their words in repeated
    runs of three, fail the base rules. The others are kept if their surprise lies
    within their language's limits. Null texts have no words; a null language is a
    language of its own. Repeated rows are judged alike, and all columns stay.
    """
    prepare(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    language = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("key"))
    scores = store(score_words(texts, lambda vocabulary: train_spelling(texts, vocabulary)), "surprise").select(
        F.col("key").alias("_scored"), F.col("bits").alias("_surprise"), F.col("alone").alias("_alone"), F.col("words").alias("_words")
    )

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        free_worker()
        return pd.DataFrame(
            [base_counts(t) for t in texts],
            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        )

    long = docs.select(language.alias("_language"), F.xxhash64(text).alias("_key")).join(scores, F.col("_key") == F.col("_scored"))
    limits = language_limits(long.where(F.col("_words") >= MIN_WORDS)).checkpoint()
    if limits.count() <= BROADCAST_LANGUAGES:  # else texts are shuffled to their language
        limits = F.broadcast(limits)
    measured = docs.withColumn("_measured", measure(text)).withColumn("_own_language", language).withColumn("_key", F.xxhash64(text))
    m = measured["_measured"]
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    within = (F.col("_surprise") <= F.col("_highest")) & F.col("_alone").between(F.col("_rare.lowest"), F.col("_rare.highest"))
    judged = measured.join(scores, F.col("_key") == F.col("_scored"), "left")
    return judged.join(limits, F.col("_own_language") == F.col("_language"), "left").select(
        *[measured[c] for c in docs.columns],
        F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            F.col("_surprise").alias("surprise"), failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"),
        ).alias("_quality"),
    )


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts and verdict for every document of the corpus."""
    return judge_documents(read_table(spark, folder, "documents").select("doc_id", "text", "lang")).select("doc_id", "_quality.*")
