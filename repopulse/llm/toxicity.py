"""Toxicity scores from a lexicon that also catches misspelled terms.

**Lexicon.** Words and word beginnings that are frequent in documents labelled
toxic and nearly absent from others are learned from a bounded sample, in which each
text counts once however often it was copied. They form a trie.

**Matching.** The Levenshtein automaton for one edit runs over the trie. All pairs
of a trie node and a number of edits that a text can be in at once make one state of
a table, so a whole batch of words is matched in step, one table lookup per
character, and most words drop out after a few.

**Context.** A term inside quotation marks within a window around it is counted apart
from one that is not. Each kind of match (term, misspelled or not, quoted or not)
has a weight learned from the sample, and the weights of a text's matches add up
to its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.quality import held_out, labelled_sample
from repopulse.llm.tables import free_worker, map_batches, prepare, read_table

#: Labelled documents learned from at most: not toxic, toxic.
SAMPLE_ROWS = (4000, 2000)
#: A term's least number of toxic documents, and how much more frequent it is there (as a logarithm).
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 3.5
#: Toxic documents that a term must add to make up for one other document.
OTHERS_COST = 20
SHORTEST_BEGINNING, LONGEST_BEGINNING = 4, 12
#: Letters from which on a word, or a word beginning, may hold an error.
ERROR_WORD, ERROR_BEGINNING = 5, 7
#: Characters before and after a match in which quotation marks count.
CONTEXT = 80
#: Partial counts that a task holds before it passes them on.
HELD_TERMS = 100_000
WORD = re.compile(r"\w+")
WORD_END = "$"
OPENING, CLOSING = "\"“„«‹‘", "\"”“»›’"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (marked with WORD_END) and word beginnings, with their toxic and other documents."""
    counts = (Counter(), Counter())

    def drain() -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["term", "others", "toxic"])

    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            terms = set()
            for word in set(WORD.findall(text.decode("utf-8", "replace").lower())):
                terms.add(word + WORD_END)
                terms.update(word[:n] for n in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1))
            counts[label].update(terms)
            if len(counts[0]) + len(counts[1]) > HELD_TERMS:
                yield drain()
    yield drain()


def learn_terms(sample: DataFrame) -> list[str]:
    """The lexicon: whole words end with WORD_END, the others are word beginnings."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, others = sizes.get(1, 0), sizes.get(0, 0)
    counts = map_batches(sample, _count_terms, "term string, others long, toxic long").groupBy("term").agg(
        F.sum("others").alias("others"), F.sum("toxic").alias("toxic")
    )
    # One and a half documents more than counted: words that chance keeps out of the others don't pass.
    weight = F.log(F.col("toxic") / (toxic + 1)) - F.log((F.col("others") + 1.5) / (others + 1))
    found = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (weight >= LEAST_WEIGHT)).orderBy(
        F.desc(F.col("toxic") - OTHERS_COST * F.col("others")), F.desc(F.length("term")), "term"
    ).collect()
    terms: dict[str, None] = {}
    beginnings: set[str] = set()
    for row in found:  # of terms that begin alike, the first says most
        term = row["term"]
        parts = [term[:n] for n in range(1, len(term) + 1)]
        if term not in beginnings and not any(part in terms for part in parts):
            terms[term] = None
            beginnings.update(parts)
    return list(terms)


class TermMatcher:
    """All terms of a lexicon, and what is one edit away from them, as one table of states."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        ends: list[int] = [-1]
        for number, term in enumerate(terms):
            node = 0
            for char in term:
                if char not in children[node]:
                    children[node][char] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][char]
            ends[node] = number
        letters = sorted({c for t in terms for c in t} - {WORD_END})
        self.letter = {c: i + 1 for i, c in enumerate(letters)}  # 0: any other character
        may_err = [len(t) - 1 >= ERROR_WORD if t[-1] == WORD_END else len(t) >= ERROR_BEGINNING for t in terms]

        def settle(pairs: set[tuple[int, int]]) -> tuple[frozenset, int]:
            """Drop pairs that another one makes superfluous; the term whose beginning has been read, if any."""
            reached = [(edits, ends[n]) for n, edits in pairs if ends[n] >= 0 and (not edits or may_err[ends[n]])]
            kept = frozenset((n, e) for n, e in pairs if not e or (n, 0) not in pairs)
            return kept, min((2 * t + e for e, t in reached), key=lambda m: (m & 1, m), default=-1)

        def read(pairs: frozenset, char: str | None) -> set[tuple[int, int]]:
            after = set()
            for node, edits in pairs:
                if char in children[node]:
                    after.add((children[node][char], edits))
                if not edits:
                    if char != WORD_END:
                        after.add((node, 1))  # a character too many
                    for other, child in children[node].items():
                        if other == WORD_END:
                            continue
                        if char != WORD_END:
                            after.add((child, 1))  # another character
                        if char in children[child]:
                            after.add((children[child][char], 1))  # a character missing
            return after

        start = frozenset({(0, 0)})
        states, rows, self_match, end_match = {start: 0}, [], [-1], []
        queue = [start]
        for state in queue:
            end_match.append(settle(read(state, WORD_END))[1])
            row = []
            for char in [None, *letters]:
                after, match = settle(read(state, char))
                key = after if match < 0 else frozenset({(-1 - match, 0)})  # a read beginning stays matched
                if key not in states:
                    states[key] = len(states)
                    self_match.append(match)
                    if match < 0:
                        queue.append(key)
                row.append(states[key])
            rows.append((states[state], row))
        self.table = np.repeat(np.arange(len(states), dtype=np.int32)[:, None], len(letters) + 1, 1)
        self.match = np.array(self_match, np.int32)
        for (at, row), match in zip(rows, end_match):
            self.table[at] = row
            self.match[at] = match
        self.dead = states.get(frozenset(), -1)
        self.final = np.array([m >= 0 for m in self_match])

    def letters(self) -> np.ndarray:
        """The column of every code point, upper case read as lower; -1 between words."""
        table = np.full(0x110000, -1, np.int16)
        for point in range(0x30000):
            char = chr(point)
            if char.isalnum() or char == "_":
                table[point] = self.letter.get(char.lower(), 0)
        return table

    def find(self, points: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and kind (2 * term + edits) of every matching word."""
        letters = columns[points]
        inside = np.r_[False, letters >= 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        state = np.zeros(len(starts), np.int32)
        active, step = np.arange(len(starts)), 0
        while len(active):
            state[active] = self.table[state[active], letters[starts[active] + step]]
            step += 1
            now = state[active]
            active = active[(starts[active] + step < ends[active]) & (now != self.dead) & ~self.final[now]]
        kinds = self.match[state]
        found = np.flatnonzero(kinds >= 0)
        return starts[found], ends[found], kinds[found]


def is_quoted(before: str, after: str) -> bool:
    """Whether a quotation that opens in the text before a match closes in the text after it."""
    if before.count('"') % 2 and '"' in after:
        return True
    opened = max(before.rfind(c) for c in OPENING[1:])
    return opened > max(before.rfind(c, opened + 1) for c in CLOSING[1:]) and opened >= 0 and any(c in after for c in CLOSING[1:])


class ToxicityModel:
    """A lexicon's matcher and the weight of each kind of match."""

    def __init__(self, terms: list[str]):
        self.matcher = TermMatcher(terms)
        self.weights = np.zeros(4 * len(terms))
        self.slope, self.offset = 1.0, -3.0
        self.columns: np.ndarray | None = None

    def matches(self, text: str) -> list[int]:
        """The kinds of matches in a text: 4 * term + 2 * misspelled + quoted."""
        if self.columns is None:
            self.columns = self.matcher.letters()
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        return sorted({
            2 * kind + is_quoted(text[max(0, a - CONTEXT):a], text[b:b + CONTEXT])
            for a, b, kind in zip(*(x.tolist() for x in self.matcher.find(points, self.columns)))
        })

    def learn(self, seen: list[tuple[int, list[int]]], share: float) -> None:
        """Weigh each kind by how much more often it occurs in toxic documents, then fit the score's scale.

        ``share`` of all documents are toxic; the sample holds more of them.
        """
        toxic = max(sum(label for label, _ in seen), 1)
        counts = np.zeros((2, len(self.weights)))
        for label, kinds in seen:
            counts[label, kinds] += 1
        # Kinds that the sample lacks lean on the exact term's weight: less if misspelled, least if quoted.
        exact = np.log((counts[1, ::4] + 0.5) / (toxic + 1)) - np.log((counts[0, ::4] + 0.5) / (len(seen) - toxic + 1))
        prior = (np.maximum(exact, 0)[:, None] * np.array([1, 0.4, 0.8, 0.2])).ravel()
        ratio = np.log((counts[1] + 0.5) / (toxic + 1)) - np.log((counts[0] + 0.5) / (len(seen) - toxic + 1))
        trust = counts.sum(0) / (counts.sum(0) + 2)
        self.weights = np.maximum(trust * ratio + (1 - trust) * prior, 0)
        sums = np.array([self.weights[kinds].sum() for _, kinds in seen])
        labels = np.array([label for label, _ in seen], float)
        balance = np.where(labels == 1, share / toxic, (1 - share) / max(len(seen) - toxic, 1))
        inputs = np.stack([np.minimum(sums, 10), np.ones(len(sums))], 1)
        fit = np.array([1.0, -3.0])
        for _ in range(30):  # Newton's method, held back a little so that separable labels settle
            p = 1 / (1 + np.exp(-inputs @ fit))
            slope = inputs.T @ (balance * (labels - p)) - 1e-3 * fit
            curve = (inputs * (balance * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
            fit = fit + np.linalg.solve(curve, slope)
        self.slope, self.offset = max(fit[0], 0.0), fit[1]

    def score(self, text: str) -> float:
        total = min(self.weights[self.matches(text)].sum(), 10) if len(self.weights) else 0.0
        return float(1 / (1 + np.exp(-(self.slope * total + self.offset))))


def train_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample of ``labels`` (``doc_id, toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS).distinct().checkpoint()
    model = ToxicityModel(learn_terms(sample))
    if not model.matcher.terms:
        return model

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [model.matches(t.decode("utf-8", "replace")) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(kinds, pa.list_(pa.int32()))], ["label", "kinds"])

    share = labels.agg(F.avg("toxic")).first()[0]
    seen = map_batches(sample, match, "label int, kinds array<int>").collect()
    model.learn([(r["label"], r["kinds"]) for r in seen], share)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``_score``: how likely the text is toxic, from 0 to 1.

    Only texts are looked at. Null and empty texts have no match and get the
    lowest score, and so does every text if nothing toxic is labelled. Repeated
    rows get equal scores; all columns stay.
    """
    spark = prepare(docs.sparkSession)
    model = spark.sparkContext.broadcast(train_model(docs, labels))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        free_worker()
        return texts.map(lambda t: model.value.score(t.decode("utf-8", "replace"))).astype("float64")

    return docs.withColumn("_score", scores(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def score_corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document; a fifth of the labelled documents is kept out of learning."""
    out = held_out(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels").where(~out)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", out.alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted")
    )
