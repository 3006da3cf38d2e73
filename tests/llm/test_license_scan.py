"""MinHash bands retrieve every notice that an exact search of all stretches finds."""

from __future__ import annotations

import random

import numpy as np

from repopulse.llm import license_texts, licenses

TEXTS = dict(license_texts.TEXTS)
FILLER = "the harbour keeps its boats behind a low wall of grey stone".split()


def stated_somewhere(notice: str, text: str) -> bool:
    """Whether any stretch of the text, tried one by one, holds 0.8 of the notice's shingles."""
    own = licenses.shingles(licenses.words_of(notice.encode())).tolist()
    found = licenses.shingles(licenses.words_of(text.encode())).tolist()
    longest = max(1, int(len(own) / licenses.CONTAINMENT))
    return any(
        len(set(found[i:i + longest]) & set(own)) >= licenses.CONTAINMENT * len(set(own)) for i in range(len(found))
    )


def test_equals_a_search_of_all_stretches():
    rng = random.Random(4)
    notices = rng.sample(licenses.NOTICES, 25) + license_texts.TEXTS[:6]
    agreed = []
    for license_id, notice in notices:
        index = licenses.NoticeIndex([(license_id, notice)])
        texts = []
        for changes in range(8):  # made-up damage: words replaced, dropped or added
            words = notice.split()
            for _ in range(changes * len(words) // 60 + changes % 2):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choices(FILLER, k=rng.randint(0, 2))
            texts.append(" ".join(rng.choices(FILLER, k=rng.randint(0, 40)) + words + rng.choices(FILLER, k=20)))
        found = index.find([licenses.words_of(t.encode()) for t in texts])
        agreed += [(stated_somewhere(notice, t), bool(f)) for t, f in zip(texts, found)]
    assert all(expected == found for expected, found in agreed)
    assert 0.2 < np.mean([expected for expected, _ in agreed]) < 0.95


def test_bands_rarely_miss_a_match():
    for group in licenses.NoticeIndex(licenses.NOTICES).classes:
        assert (1 - group.similarity) ** len(group.bands) <= licenses.MISSED


def test_two_related_licenses_are_both_found(spark):
    reworded = TEXTS["BSD-2-Clause"].replace("COPYRIGHT HOLDER OR", "REGENTS OR")
    text = " ".join([TEXTS["BSD-3-Clause"], *FILLER, reworded])
    rows = [(1, text), (1, text), (2, ""), (None, TEXTS["ISC"]), (3, " ".join(FILLER * 20_000 + [TEXTS["ISC"]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["license"]) for r in licenses.scan_licenses(docs).collect())
    assert found == [(0, "ISC"), *[(1, "BSD-2-Clause")] * 2, *[(1, "BSD-3-Clause")] * 2, (3, "ISC")]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_denied_statements_state_nothing():
    index = licenses.NoticeIndex(licenses.NOTICES)
    texts = [b"This is not licensed under the MIT License.", b"This is licensed under the MIT License."]
    found = index.find([licenses.words_of(t) for t in texts])
    assert [[m[0] for m in matches] for matches in found] == [[], ["MIT"]]
