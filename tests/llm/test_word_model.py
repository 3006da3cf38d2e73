"""The model of word sequences: against a direct computation, and on words in no order."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from repopulse.llm import perplexity, word_model
from repopulse.llm.words import split_words


def test_probabilities_equal_a_direct_computation():
    rng = np.random.default_rng(4)
    pairs = [(int(c), int(w), int(h)) for c, w, h in zip(rng.zipf(1.5, 3000) % 40, rng.zipf(1.4, 3000) % 60, rng.integers(0, 2, 3000))]
    alone = 2.0 + np.array([w % 7 for _, w, _ in pairs])
    keys = np.array([c << 24 | w for c, w, _ in pairs], np.uint64)
    found = word_model.sequence_bits(keys, np.array([h for *_, h in pairs]), alone)
    for half in (0, 1):
        times = Counter((c, w) for c, w, h in pairs if h != half)
        n = [sum(t == i for t in times.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        taken = {w: min(t, 3) - (min(t, 3) + 1) * y * n[min(t, 3) + 1] / n[min(t, 3)] for w, t in times.items()}
        for (c, w, h), bits, own in zip(pairs, found, alone):
            if h == half:
                total = sum(t for (a, _), t in times.items() if a == c)
                left = sum(t for (a, _), t in taken.items() if a == c) / total if total else 1
                known = (times[c, w] - taken[c, w]) / total if (c, w) in times else 0
                assert math.isclose(bits, -math.log2(known + left * 2 ** -own), rel_tol=1e-9)


def test_scoring_a_group_takes_little_memory():
    """The groups are made up. Two tasks of an executor score groups of some million words at the same time."""
    rng = np.random.default_rng(6)
    grams = np.zeros(200_000, word_model.GRAM)
    grams["key"] = np.sort(rng.integers(0, 1 << 40, len(grams), np.uint64))
    grams["text"] = rng.integers(0, 2000, len(grams))
    planes = pa.compress(grams.view(np.uint8).reshape(len(grams), -1).T.tobytes(), "zstd", asbytes=True)
    cells = pa.table({"block": [0], "size": [len(grams)], "grams": pa.array([planes], pa.binary()), "texts": pa.array([b""], pa.binary())})
    tracemalloc.start()
    try:
        word_model._score_group(cells)
        assert tracemalloc.get_traced_memory()[1] < 110 * len(grams)
    finally:
        tracemalloc.stop()


def test_words_of_a_batch_are_those_of_its_texts():
    texts = [b"", b" The the\tTHE\n", "é É a".encode(), b"x" * 70_000 + b" ab ba", b"ab"]
    words = split_words(texts)
    expected = [(i, w.lower()) for i, t in enumerate(texts) for w in t.split()]
    assert words.texts.tolist() == [i for i, _ in expected]
    named = {(h, w) for h, (_, w) in zip(words.hashes.tolist(), expected)}
    assert len(named) == len({h for h, _ in named}) == len({w for _, w in expected})


def test_words_in_no_order_are_rejected(spark):
    # A made-up language in which each word has three possible successors; the last 20 texts are shuffled.
    rng = random.Random(8)
    names = ["".join(rng.choice("abcdeorst") for _ in range(6)) for _ in range(200)]
    after = {w: rng.sample(names, 3) for w in names}
    texts = []
    for _ in range(220):
        text = [rng.choice(names)]
        while len(text) < 150:
            text.append(rng.choice(after[text[-1]]))
        texts.append(text)
    for text in texts[200:]:
        rng.shuffle(text)
    docs = spark.createDataFrame([(i, " ".join(t), "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["_quality"]["kept"] for r in perplexity.judge_documents(docs).collect()}
    assert not any(kept[i] for i in range(200, 220))
    assert sum(kept[i] for i in range(200)) >= 190
