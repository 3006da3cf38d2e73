"""Byte-level BPE encoding by proposing tokens greedily and verifying them.

For every new word a greedy longest match over the vocabulary proposes tokens.
A proposal is the word's true encoding exactly when each pair of neighbouring
tokens is *compatible*: merging the pair's joined bytes gives back those two
tokens. All pairs of a batch of words are looked up at once in a sorted array of
known verdicts. Only words with a failing pair go through the merge rules.

Texts are cut in front of spaces, and each worker remembers the ids of the
chunks it has seen, so frequent words cost one dictionary lookup.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.tables import keep_in_worker, map_batches, prepare, read_table, tokenizer_path

#: How a text is cut into words before any merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space inside a run of white space: such texts can't be cut at every space.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
#: Chunks that never share a word: white space with the text that follows it, or closing white space.
CHUNKS = re.compile(r"\s*\S+|\s+")
#: Distinct chunks and words a worker remembers before it starts afresh.
REMEMBERED = 700_000
PAIR_BITS = 20
#: Bytes of a token's beginning by which its greatest length is looked up.
PREFIX = 3
#: Bytes from which on a word's pairs are kept in a queue.
LONG_WORD = 400


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, mapped back to the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary and merge rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = token
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.single = [vocab[bytes([b])] for b in range(256)]
        id_of = {token: i for token, i in spec["model"]["vocab"].items()}
        merges = spec["model"]["merges"]
        self.rank = {(id_of[a], id_of[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [id_of[a + b] for a, b in merges]
        # A proposal may only use tokens that the merge rules can make.
        self.tokens = {token: i for token, i in vocab.items() if self.merge(token) == [i]}
        # Length of the longest token that begins with given bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.tokens:
            self.longest[token[:PREFIX]] = max(len(token), self.longest.get(token[:PREFIX], 0))
        self.pairs = np.zeros(0, np.int64)
        self.pair_fits = np.zeros(0, bool)
        self.word_ids: dict[str, bytes] = {}
        self.chunk_ids: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Apply the merge rules: always the earliest rule first, leftmost pair first."""
        ids = [self.single[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank, merged = self.rank.get, self.merged
        last = len(merged)
        ranks = [rank(pair, last) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < last:
            i = ranks.index(best)
            ids[i:i + 2] = [merged[best]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), last)
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), last)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, whose time hardly grows faster than the word."""
        rank, merged, end = self.rank, self.merged, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(rank[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rank]
        heapq.heapify(queue)
        while queue:
            best, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j == end or ids[j] != right:
                continue  # one of the two has merged with its other neighbour meanwhile
            ids[i], ids[j] = merged[best], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for at, pair in ((i, (ids[i], ids[k] if k < end else -1)), (before[i], (ids[before[i]], ids[i]))):
                if at >= 0 and pair in rank:
                    heapq.heappush(queue, (rank[pair], at, pair))
        return [i for i in ids if i >= 0]

    def propose(self, word: bytes) -> list[int]:
        """The longest token at each position, from left to right."""
        if (whole := self.tokens.get(word)) is not None:
            return [whole]
        found, start, end, tokens = [], 0, len(word), self.tokens
        while start < end:
            stop = min(end, start + self.longest.get(word[start:start + PREFIX], PREFIX - 1))
            while (token := tokens.get(word[start:stop])) is None:
                stop -= 1
            found.append(token)
            start = stop
        return found

    def fits(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring tokens (left << PAIR_BITS | right) is compatible."""
        new = np.setdiff1d(pairs, self.pairs)
        if len(new):
            verdicts = []
            for pair in new.tolist():
                left, right = pair >> PAIR_BITS, pair & ((1 << PAIR_BITS) - 1)
                verdicts.append(self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right])
            known = np.concatenate([self.pairs, new])
            order = np.argsort(known)
            self.pairs = known[order]
            self.pair_fits = np.concatenate([self.pair_fits, np.array(verdicts, bool)])[order]
        return self.pair_fits[np.searchsorted(self.pairs, pairs)]

    def learn_words(self, words: list[str]) -> None:
        """Encode new words: propose, verify all neighbours at once, merge where that fails."""
        encoded = [w.encode("utf-8") for w in words]
        proposals = [self.propose(w) for w in encoded]
        lengths = np.array([len(p) for p in proposals])
        flat = np.fromiter((i for p in proposals for i in p), np.int64, lengths.sum())
        owner = np.repeat(np.arange(len(words)), lengths)
        inner = owner[1:] == owner[:-1]
        pairs = (flat[:-1] << PAIR_BITS | flat[1:])[inner]
        for i in np.unique(owner[1:][inner][~self.fits(pairs)]).tolist():
            proposals[i] = self.merge(encoded[i])
        for word, ids in zip(words, proposals):
            self.word_ids[word] = struct.pack(f"<{len(ids)}I", *ids)

    def learn_chunks(self, chunks: set[str]) -> None:
        """Encode new chunks, after all of their new words."""
        words = {chunk: WORDS.findall(chunk) for chunk in chunks}
        new = {w for found in words.values() for w in found if w not in self.word_ids}
        if new:
            self.learn_words(list(new))
        for chunk, found in words.items():
            self.chunk_ids[chunk] = b"".join([self.word_ids[w] for w in found])

    def chunks(self, text: str) -> list[str]:
        """Cut a text so that no word spans two chunks."""
        if INNER_SPACE.search(text):
            return CHUNKS.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + c for c in rest]]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.chunk_ids) > REMEMBERED or len(self.word_ids) > REMEMBERED:
            self.chunk_ids, self.word_ids = {}, {}
        cut = []
        for text in texts:
            parts = self.special_parts.split(text) if self.special_parts and "<" in text else [text]
            cut.append([p if p in self.special else self.chunks(p) for p in parts])
        seen: set[str] = set()
        for parts in cut:
            for part in parts:
                if not isinstance(part, str):
                    seen.update(part)
        self.learn_chunks(seen.difference(self.chunk_ids))
        ids = self.chunk_ids
        return [
            b"".join([
                np.array([self.special[p]], "<u4").tobytes() if isinstance(p, str) else b"".join([ids[c] for c in p])
                for p in parts
            ])
            for parts in cut
        ]

    def decode(self, ids: bytes) -> bytes:
        """The text of encoded ids, in UTF-8."""
        table = self.bytes_of
        joined = b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return joined.decode("utf-8", "replace").encode("utf-8")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids``: every text's token ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Repeated rows are encoded once
    each. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    prepare(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = keep_in_worker(f"codec of {tokenizer_file}", lambda: BytePairCodec(tokenizer_file))
        for batch in batches:
            ids = codec.encode_batch([(t or b"").decode("utf-8", "replace") for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, encode, "doc_id long, ids binary", keeps=True)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, text``: the text of every row of :func:`encode_documents`, as UTF-8 bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = keep_in_worker(f"codec of {tokenizer_file}", lambda: BytePairCodec(tokenizer_file))
        for batch in batches:
            texts = [codec.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "text"]
            )

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, text binary", keeps=True)


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both let two runs or tokenizers be compared."""
    path = tokenizer_path("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
