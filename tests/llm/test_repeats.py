"""Removal of repeated passages and strings against brute force.  All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from encore.llm.passages import remove_repeated_passages
from encore.llm.substrings import remove_repeated_strings, repeated_strings
from encore.llm.suffixes import repeated_windows, suffix_ranks

ODD = [(None, "no id " * 20), (900, None), (901, ""), (902, " \t\n "), (903, "a " * 70), (904, "é" * 150), (905, "x" * 3000)]


def texts(seed, words=6):
    pick = random.Random(seed)
    vocabulary = ["ab", "c", "dé", "efg", "h", "ß"][:words]
    line = lambda n: "".join(pick.choice(vocabulary) + pick.choice(" \n  \t") for _ in range(n))
    shared = [line(pick.randint(5, 60)) for _ in range(6)]
    rows = [(i, "".join(pick.choice([line(pick.randint(1, 40)), pick.choice(shared)]) for _ in range(pick.randint(1, 6)))) for i in range(60)]
    return rows + ODD


@pytest.mark.parametrize("length", [1, 5, 8])
def test_passages(table, length):
    rows = texts(length)
    seen, expected = set(), {}
    for doc, text in sorted((r for r in rows if r[0] is not None)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    words = "no id " * 20
    expected[None] = (40, 0, hashlib.sha256(words.strip().encode()).hexdigest(), words.strip())
    docs = table([(*r, "other") for r in rows], "doc_id long, text string, starts string")
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, length).collect()} == expected


@pytest.mark.parametrize("together", [1000, 2])
def test_strings(table, together):
    """Stretches that share a string are sorted together, or compared one by one where they are many."""
    length, rows = 20, texts(40 + together, 4)
    data = {doc: (text or "").encode() for doc, text in rows if doc is not None}
    count = {}
    for text in data.values():
        for i in range(len(text) - length + 1):
            count[text[i : i + length]] = count.get(text[i : i + length], 0) + 1
    expected = {doc: {j for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for j in range(i, i + length)} for doc, t in data.items()}
    docs = table(rows, "doc_id long, text string")
    found = {doc: set() for doc in data}
    for r in repeated_strings(docs, length, together).collect():
        found[r["doc_id"]] |= set(range(r["start"], r["start"] + r["size"]))
    assert found == expected
    if together == 1000:
        for r in remove_repeated_strings(docs, length).where("doc_id is not null").collect():
            text, gone = data[r["doc_id"]], expected[r["doc_id"]]
            kept = bytes(b for i, b in enumerate(text) if i not in gone)
            assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), len(gone), len([i for i in gone if i - 1 not in gone]))
            assert bytes(r["kept"]) == kept and r["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_no_documents(table):
    docs = table([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_strings(docs).count() == 0


def test_suffixes_are_in_lexical_order():
    random_numbers = np.random.default_rng(7)
    for n in [*range(1, 40), 500]:
        symbols = random_numbers.integers(1, 4, n)
        text = symbols.astype(np.uint8).tobytes()
        assert list(np.argsort(suffix_ranks(symbols, n), kind="stable")) == sorted(range(n), key=lambda i: text[i:])
    data = random_numbers.integers(0, 2, 400).astype(np.uint8)
    for length in (3, 9, 13):
        start = np.arange(0, 400 - length, 2)
        windows = [data[s : s + length].tobytes() for s in start]
        assert list(repeated_windows(data, start, length)) == [windows.count(w) > 1 for w in windows]


@pytest.mark.parametrize("remove, column", [(remove_repeated_passages, "kept_text"), (remove_repeated_strings, "kept")])
def test_rows_that_share_an_id(table, remove, column):
    """Each row keeps what is its own, however long the other rows with its id are."""
    shared = "one two three four five six seven eight nine ten "
    rows = [(1, "short"), (1, "a b c d e f g " + shared), (1, None), (2, shared + "z"), (2, shared + "z"), (None, shared)]
    found = remove(table(rows, "doc_id long, text string"), 10).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "1", "2", "2", "None"]
    kept = sorted((r[column] if isinstance(r[column], str) else bytes(r[column]).decode()) for r in found if r["doc_id"] is not None)
    assert "short" in kept and any(k.startswith("a b c d e f g") for k in kept)
    assert sum("five six" in k for k in kept) == (column == "kept_text")
