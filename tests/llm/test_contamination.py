"""Benchmark passages in small made-up texts, against a direct search."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from repopulse.llm import contamination

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdeé7") for _ in range(RNG.randint(1, 5))) for _ in range(200)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(words))


#: Items, among them a null text, one without words, one of three words and a repeated id. All made up.
ITEMS = [("a", prose(30)), ("b", prose(12)), ("c", "Three short words"), ("d", None), ("e", "?!"), ("a", prose(14)), (None, prose(11))]
TEXTS = [
    None, "", " ... ", prose(200), ITEMS[0][1], prose(20) + " " + re.sub("[a-z]", lambda m: m.group().upper(), ITEMS[1][1]).replace(" ", ", ") + "! " + prose(9),
    " ".join(ITEMS[0][1].split()[3:13]) + " " + ITEMS[5][1], "some three SHORT words, three short words", ITEMS[6][1] + " end",
    " ".join(ITEMS[0][1].split()[:9]), prose(3000) + " " + ITEMS[1][1],
]


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None, size: int) -> tuple[int, int, list[str]]:
    words, hit, items = words_of(text), set(), set()
    for item, item_text in ITEMS:
        wanted = words_of(item_text)
        length = min(size, len(wanted))
        windows = {tuple(wanted[a:a + length]) for a in range(len(wanted) - length + 1)} if length else set()
        for a in range(len(words) - length + 1):
            if tuple(words[a:a + length]) in windows:
                hit.update(range(a, a + length))
                items.add(item)
    return len(words), len(hit), sorted(items - {None})


@pytest.fixture(scope="module")
def tables(spark):
    docs = [(i, t, ["x"], 2.0) for i, t in enumerate(TEXTS)] * 2
    return (
        spark.createDataFrame(docs, "doc_id long, text string, items array<string>, n_hit double").repartition(3),
        spark.createDataFrame(ITEMS, "item_id string, text string"),
    )


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 150])
def test_equals_a_direct_search(tables, block_bytes):
    """Also when the benchmark is scanned in several blocks."""
    rows = contamination.mark_leaks(*tables, block_bytes=block_bytes).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        leak = r["_leak"]
        assert (leak["n_words"], leak["n_hit"], leak["items"]) == expected(TEXTS[r["doc_id"]], 10), r["doc_id"]
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert sum(len(words_of(data[s["start"]:s["end"]].decode())) for s in leak["spans"]) == leak["n_hit"]
        assert (r["items"], r["n_hit"]) == (["x"], 2.0)


def test_long_items_are_cut_without_losing_windows(tables, monkeypatch):
    texts = [text.encode() for text in (ITEMS[0][1], ITEMS[2][1])]
    monkeypatch.setattr(contamination, "PART_WORDS", 4)
    batch = pa.RecordBatch.from_arrays([pa.array(["a", "c"]), pa.array(texts, pa.binary())], ["item", "words"])
    parts = next(contamination._item_parts(iter([batch]), 10)).to_pylist()
    windows = [p["words"].split()[i:i + 10] for p in parts if p["item"] == "a" for i in range(len(p["words"].split()) - 9)]
    whole = texts[0].split()
    assert windows == [whole[i:i + 10] for i in range(len(whole) - 9)]
    assert [p["words"] for p in parts if p["item"] == "c"] == [b"three short words"]


def test_removal(tables):
    docs, benchmark = tables
    clean = {r["doc_id"]: r["text"] for r in contamination.cut_leaks(docs, benchmark).collect()}
    assert clean[3] == TEXTS[3] and clean[0] is None and clean[4] == ""
    assert clean[5].startswith(" ".join(TEXTS[5].split()[:20])) and len(words_of(clean[5])) == 29
    left = {r["doc_id"] for r in contamination.drop_leaked(docs, benchmark).collect()}
    assert left == {i for i, t in enumerate(TEXTS) if not expected(t, 10)[1]}


def test_empty_tables(tables):
    docs, benchmark = tables
    assert contamination.mark_leaks(docs.limit(0), benchmark).count() == 0
    assert {r["_leak"]["n_hit"] for r in contamination.mark_leaks(docs, benchmark.limit(0)).collect()} == {0}
