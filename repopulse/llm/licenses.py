"""Find license notices in documents.

Notices and texts are compared by their five-word shingles, in two steps:

1. A text is cut into overlapping windows, and MinHash bands retrieve the notices that
   resemble one. Notices of similar length share their windows, and each such class has
   as many bands as it takes to miss a match with a probability of at most ``MISSED``.
2. Every retrieved notice is compared exactly with the windows that led to it. It is found
   wherever a stretch, up to a quarter longer than the notice, has at least 0.8 of its shingles.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.license_texts import all_notices
from repopulse.llm.tables import map_batches, prepare, read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Highest probability that the bands of a notice miss a text with just enough of its shingles.
MISSED = 0.001
#: Up to this many shingles, notices of each length form a class; beyond, a class spans this ratio of lengths.
SHORT_NOTICE = 7
CLASS_RATIO = 1.5
#: Words that, right before a statement such as "licensed under the MIT License", deny it.
DENIALS = {b"not", b"never", b"isnt", b"arent", b"wasnt"}
PUNCTUATION = b".,;:!?\"'()[]<>*#/|`"

#: License notices, by SPDX identifier.
NOTICES = all_notices(SHINGLE_WORDS)


def words_of(text: bytes) -> list[bytes]:
    """The words of a text without case and punctuation."""
    return text.lower().translate(None, PUNCTUATION).split()


def shingles(words: list[bytes]) -> np.ndarray:
    """A hash of every run of five words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(hashes) < SHINGLE_WORDS:
        return hashes[:0]
    count = len(hashes) - SHINGLE_WORDS + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def reordered(hashes: np.ndarray, band: int) -> np.ndarray:
    """The hashes in another random order for each band."""
    mixed = (hashes ^ np.uint64(band * 0xD1342543DE82EF95 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


class WindowClass:
    """Notices of similar length, the windows that suit them, and their MinHash bands."""

    def __init__(self, owners: list[int], parts: list[np.ndarray], needed: list[int], longest: list[int]):
        self.step = max(1, min(longest) // 8)
        # A window holds every stretch that begins up to a step after it.
        self.blocks = -(-(max(longest) + self.step - 1) // self.step)
        self.span = self.blocks * self.step
        self.similarity = min(n / (len(p) + self.span - n) for n, p in zip(needed, parts))
        bands = 1 if self.similarity >= 1 else math.ceil(math.log(MISSED) / math.log(1 - self.similarity))
        self.bands = []
        for band in range(bands):
            found = defaultdict(list)
            for owner, part in zip(owners, parts):
                found[int(reordered(part, band).min())].append(owner)
            keys = np.array(sorted(found), np.uint64)
            likely = np.zeros(2 ** 16, bool)  # rules out nearly all windows before the search
            likely[keys >> np.uint64(48)] = True
            self.bands.append((keys, likely, [found[k] for k in keys.tolist()]))

    def retrieve(self, values: np.ndarray, band: int) -> Iterator[tuple[int, int]]:
        """Notices and the first shingle of each window that shares their smallest value of this band."""
        if self.step > 1:
            padded = np.full(-(-len(values) // self.step) * self.step, np.iinfo(np.uint64).max, np.uint64)
            padded[:len(values)] = values
            values = padded.reshape(-1, self.step).min(1)
        smallest, covered = values.copy(), 1
        while covered < self.blocks:
            more = min(covered, self.blocks - covered)
            smallest[:-more] = np.minimum(smallest[:-more], smallest[more:])
            covered += more
        keys, likely, owners = self.bands[band]
        windows = np.flatnonzero(likely[smallest >> np.uint64(48)])
        at = np.minimum(np.searchsorted(keys, smallest[windows]), len(keys) - 1)
        same = keys[at] == smallest[windows]
        for window, key in zip(windows[same].tolist(), at[same].tolist()):
            for owner in owners[key]:
                yield owner, window * self.step


class NoticeIndex:
    """All notices with their shingles, in classes of similar length."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.licenses = [license_id for license_id, _ in notices]
        whole = [shingles(words_of(text.encode())) for _, text in notices]
        self.longest = [max(1, int(len(p) / CONTAINMENT)) for p in whole]
        self.parts = [np.unique(p) for p in whole]
        self.needed = [math.ceil(CONTAINMENT * len(p) - 1e-9) for p in self.parts]
        classes = defaultdict(list)
        for owner, part in enumerate(whole):
            if len(part):
                size = len(part)
                classes[size if size < SHORT_NOTICE else SHORT_NOTICE + int(math.log(size / SHORT_NOTICE, CLASS_RATIO))].append(owner)
        self.classes = [
            WindowClass(o, *([kept[i] for i in o] for kept in (self.parts, self.needed, self.longest))) for o in classes.values()
        ]

    def candidates(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Notice, start and end of the regions that may hold it, a few overlapping windows each."""
        windows = set()
        for band in range(max(len(c.bands) for c in self.classes) if len(hashes) else 0):
            values = reordered(hashes, band)
            for group in self.classes:
                if band < len(group.bands):
                    windows.update((owner, start, start + group.span) for owner, start in group.retrieve(values, band))
        regions: list[tuple[int, int, int]] = []
        for owner, start, end in sorted(windows):
            if regions and regions[-1][0] == owner and start <= regions[-1][2] and end - regions[-1][1] <= 4 * (end - start):
                regions[-1] = (owner, regions[-1][1], end)
            else:
                regions.append((owner, start, end))
        return regions

    def best_stretch(self, owner: int, hashes: np.ndarray) -> tuple[int, int, int] | None:
        """First and last shingle, and number of shared shingles, of the stretch that is closest to a notice."""
        own = self.parts[owner]
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        spots = np.flatnonzero(own[at] == hashes)
        if len(spots) < self.needed[owner]:
            return None
        shared = list(zip(spots.tolist(), at[spots].tolist()))
        inside, first, best = Counter(), 0, (0, 0, 0)
        for spot, key in shared:
            inside[key] += 1
            while shared[first][0] <= spot - self.longest[owner] or inside[shared[first][1]] > 1:
                inside[shared[first][1]] -= 1  # too far back, or repeated later on
                if not inside[shared[first][1]]:
                    del inside[shared[first][1]]
                first += 1
            if len(inside) > best[2]:
                best = (shared[first][0], spot, len(inside))
        return best if best[2] >= self.needed[owner] else None

    def find(self, texts: list[list[bytes]]) -> list[list[tuple[str, int, float]]]:
        """License, first word and containment of the notices in each text, given as words."""
        parts = [shingles(words) for words in texts]
        starts = np.cumsum([0] + [len(p) for p in parts])
        regions = [[] for _ in texts]
        for owner, start, end in self.candidates(np.concatenate([*parts, np.zeros(0, np.uint64)])):
            # Windows run on into the next text; matches don't.
            text = int(np.searchsorted(starts, start, "right")) - 1
            while text < len(texts) and starts[text] < end:
                regions[text].append((owner, max(start - int(starts[text]), 0), min(end - int(starts[text]), len(parts[text]))))
                text += 1
        return [self._matches(*found) for found in zip(texts, parts, regions)]

    def _matches(self, words: list[bytes], hashes: np.ndarray, regions: list[tuple]) -> list[tuple[str, int, float]]:
        """Matches in separate places, best first, since notices of different licenses differ in few words.

        Where a better match takes a notice's place, the rest of its region is searched again.
        """
        queue: list[tuple] = []
        taken: list[tuple[int, int]] = []
        found = []

        def search(owner: int, begin: int, end: int) -> None:
            best = self.best_stretch(owner, hashes[begin:end]) if begin < end else None
            if best:
                share = best[2] / len(self.parts[owner])
                heappush(queue, (-best[2], -share, owner, begin + best[0], begin + best[1], begin, end))

        for region in regions:
            search(*region)
        while queue:
            _, share, owner, first, last, begin, end = heappop(queue)
            at = bisect_left(taken, (first, last))
            beside = taken[max(at - 1, 0):at + 1]
            a, b = next(((a, b) for a, b in beside if first < b + SHINGLE_WORDS and a < last + SHINGLE_WORDS), (None, None))
            if a is None:
                a, b = first, last
                insort(taken, (first, last))
                if not (len(self.parts[owner]) < SHORT_NOTICE and first and words[first - 1] in DENIALS):
                    found.append((self.licenses[owner], first, -share))
            search(owner, begin, min(end, a - SHINGLE_WORDS + 1))
            search(owner, max(begin, b + SHINGLE_WORDS), end)
        return found


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, first_word, containment``: one row for each license a document states.

    Of several notices of one license, the longest match is returned. The text of a GNU
    license ends with a sample header, which is found as well. Statements that are denied, as in
    "not licensed under", don't count. Texts that are null or have under five words state none, and
    an empty table gives no rows. Repeated rows are scanned once each, and texts of any length whole.
    """
    prepare(docs.sparkSession)
    index = NoticeIndex(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.find([words_of(text or b"") for text in batch.column(1).to_pylist()])
            rows = []
            for doc_id, matches in zip(batch.column(0).to_pylist(), found):
                best: dict[str, tuple] = {}
                for license_id, first, share in matches:
                    best.setdefault(license_id, (doc_id, license_id, first, share))
                rows += best.values()
            types = [pa.int64(), pa.string(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                ["doc_id", "license", "first_word", "containment"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, scan, "doc_id long, license string, first_word long, containment double")


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents of the corpus."""
    return scan_licenses(read_table(spark, folder, "documents"))
