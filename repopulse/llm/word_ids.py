"""Token ids of whole texts, remembered piece by piece.

The tokenizer lowers all letters, drops white space and cuts the rest into runs of letters, single
digits and runs of other characters. It never joins text across such a cut, so a text's ids are
those of its pieces, one after the other, and each piece is encoded once. All pieces of a batch are
cut and looked up at once. Only what they consist of counts, so "The" and "the," share a piece.

Cuts are made between two ASCII characters or at white space. Other characters, and apostrophes (as
``'s`` is cut in its own way), stay with their neighbours; the tokenizer cuts such pieces further.
"""

from __future__ import annotations

import os

import numpy as np

from repopulse.llm.words import mix

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 800_000
#: Pieces handed to the tokenizer at once, whose results take far more memory than the ids, and in one text.
ENCODED_PIECES = 5_000
LINE_PIECES = 25
#: Bytes of the longest pieces that are remembered. With their length, they fill three 64-bit numbers.
LONGEST = 23
#: Bits of a hash by which remembered pieces are looked up.
SLOT_BITS = 22
UNCUT, LETTER, OTHER, DIGIT, SPACE = range(5)
#: Bytes that begin the marks which may join a letter before them. Whether they do can depend on its case.
MARKS = b"\xcc", b"\xcd"


def _kinds() -> bytes:
    kinds = [UNCUT if c >= 128 or c == ord("'") else OTHER for c in range(256)]
    for c in range(128):
        if bytes([c]).isspace():
            kinds[c] = SPACE
        elif bytes([c]).isalnum():
            kinds[c] = DIGIT if bytes([c]).isdigit() else LETTER
    return bytes(kinds)


def _edges(side: int) -> bytes:
    """For each pair of kinds, whether a piece ends after the first one (side 0) or starts with the second (side 1)."""
    edges = bytearray(256)
    for a in range(5):
        for b in range(5):
            cut = SPACE in (a, b) or UNCUT not in (a, b) and (a != b or a == DIGIT)
            edges[a << 3 | b] = cut and (a, b)[side] != SPACE
    return bytes(edges)


KINDS, ENDS, STARTS = _kinds(), _edges(0), _edges(1)
#: For each length, the bits of three 64-bit numbers that hold a piece.
MASKS = np.array([[(1 << 8 * min(max(n - at, 0), 8)) - 1 for n in range(LONGEST + 1)] + [0] for at in (0, 8, 16)], np.uint64)


def _put(array: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``array`` with ``more`` after its first ``used`` values. A full one grows to twice its size."""
    if used + len(more) > len(array):
        return np.concatenate([array[:used], more, np.zeros(used + len(more), array.dtype)])
    array[used:used + len(more)] = more
    return array


class WordEncoder:
    """The ids that a tokenizer of lower-case words gives to whole texts, without special tokens around them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        # Tasks already use all cores, and each thread of the tokenizer would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.normalizer, self.no_normalizer = self.tokenizer.normalizer, normalizers.Sequence([])
        self.cutter = self.tokenizer.pre_tokenizer
        self.no_cutter = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends_piece = np.isin(np.arange(self.tokenizer.get_vocab_size()), ends)
        self._forget()

    def _forget(self) -> None:
        #: Remembered pieces, numbered from one; those of ``slots`` are found by hash.
        self.remembered = 0
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.keys = [np.zeros(1, np.uint64)] * 3
        self.ends = np.zeros(1, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode_batch(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        special = [token.encode() for token in self.special]
        whole = [i for i, text in enumerate(texts) if any(token in text for token in special)]
        found = self._encode_cut([b"" if i in whole else text for i, text in enumerate(texts)] if whole else texts)
        for i in whole:
            found[i] = np.array(self.tokenizer.encode(texts[i].decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")
        return found

    def _encode_cut(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.remembered > REMEMBERED_PIECES:
            self._forget()
        data = b" ".join([b"", *[t if any(m in t for m in MARKS) else t.lower() for t in texts], b" " * 24])
        kinds = np.frombuffer(data.translate(KINDS), np.uint8)
        pairs = (kinds[:-1] << 3 | kinds[1:]).tobytes()
        starts, ends = (np.flatnonzero(np.frombuffer(pairs.translate(edges), bool)) + 1 for edges in (STARTS, ENDS))
        numbers = self._numbers(data, starts, ends)
        begins = self.ends[numbers - 1]
        sizes = self.ends[numbers] - begins
        upto = np.cumsum(np.r_[0, sizes])
        ids = self.ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        edges = upto[np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))].tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def _numbers(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece; new ones are encoded."""
        sizes = np.minimum(ends - starts, LONGEST + 1)
        windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from each place on
        keys = [windows[starts + 8 * i] & MASKS[i][sizes] for i in range(3)]
        keys[2] |= sizes.astype(np.uint64) << np.uint64(56)
        slots = (mix(keys[0] + mix(keys[1] + mix(keys[2]))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        numbers, new = np.zeros(len(starts), np.int64), np.arange(len(starts))
        for other in (0, 1):  # a piece is in one of two slots
            at = self.slots[slots[new] ^ other]
            same = sizes[new] <= LONGEST
            for known, key in zip(self.keys, keys):
                same &= known[at] == key[new]
            numbers[new[same]] = at[same]
            new = new[~same]
        if len(new):
            pieces = [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            first = dict(zip(pieces, new.tolist()))
            before = self.remembered
            order = self._learn(list(first))
            places = np.array([first[piece] for piece in order])
            self.keys = [_put(known, before + 1, key[places]) for known, key in zip(self.keys, keys)]
            slots = slots[places]
            self.slots[np.where(self.slots[slots] > 0, slots ^ 1, slots)] = np.arange(before + 1, self.remembered + 1)
            named = dict(zip(order, range(before + 1, self.remembered + 1)))
            numbers[new] = [named[piece] for piece in pieces]
        return numbers

    def _learn(self, pieces: list[bytes]) -> list[bytes]:
        """Encode new pieces, and return them in the order of their numbers."""
        plain = [p for p in pieces if p.isascii() and b"'" not in p]
        other = [p for p in pieces if not p.isascii() or b"'" in p]
        for part in (plain[at:at + ENCODED_PIECES] for at in range(0, len(plain), ENCODED_PIECES)):
            ids = self._encode_lines([p.decode().lower() for p in part], self.no_cutter)
            self._remember(ids, np.flatnonzero(self.ends_piece[ids]) + 1)
        # A special token, which no piece holds, parts the others; no mark joins the space that follows it.
        token, break_id = next(iter(self.special.items()))
        for part in (other[at:at + ENCODED_PIECES] for at in range(0, len(other), ENCODED_PIECES)):
            text = f"{token} ".join([*[p.decode("utf-8", "replace") for p in part], ""])
            lines = self.normalizer.normalize_str(text).split(f"{token} ")[:-1]
            ids = self._encode_lines([f"{line}{token}" for line in lines], self.cutter)
            breaks = np.flatnonzero(ids == break_id)
            self._remember(ids[ids != break_id], breaks - np.arange(len(breaks)))
        return plain + other

    def _encode_lines(self, pieces: list[str], cutter: object) -> np.ndarray:
        """Encode pieces that are normal already, many of them as one text."""
        lines = [" ".join(pieces[at:at + LINE_PIECES]) for at in range(0, len(pieces), LINE_PIECES)]
        normalizer, self.tokenizer.normalizer = self.normalizer, self.no_normalizer
        self.tokenizer.pre_tokenizer = cutter
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = normalizer, self.cutter
        return np.concatenate([np.array(e.ids, np.uint32) for e in found])

    def _remember(self, ids: np.ndarray, ends: np.ndarray) -> None:
        """Number the pieces whose ids end at ``ends``."""
        used = int(self.ends[self.remembered])
        self.ids = _put(self.ids, used, ids)
        self.ends = _put(self.ends, self.remembered + 1, (used + ends).astype(np.int32))
        self.remembered += len(ends)
