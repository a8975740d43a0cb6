"""Alignment of two tokenizers against a comparison of all pairs of tokens.  All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from encore.llm import token_alignment
from encore.llm.token_alignment import align, align_tokenizers, byte_level_alphabet


@pytest.fixture(scope="module")
def models():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(models, rows):
    """Tokens by each tokenizer's own library, links and groups by comparing byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(models[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    first.encode_special_tokens = True
    byte = byte_level_alphabet()
    cut = {}
    for key, text in enumerate(text for _, text in rows):
        text = text or ""
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        whole = (" " + text).encode()
        cut[key] = (a, b) if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])
    links, groups = defaultdict(list), {}
    for key, sides in cut.items():
        spans = [[(i, end - len(t), end) for (i, t), end in zip(side, accumulate(len(t) for _, t in side))] for side in sides]
        links[key] = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        inside = lambda side, low, high: ",".join(str(i) for i, s, e in side if low < e <= high)
        groups[key] = ";".join(f"{inside(spans[0], a, b)}|{inside(spans[1], a, b)}" for a, b in zip([0, *common], common))
    count = Counter(pair for pairs in links.values() for pair in pairs)
    highest = defaultdict(int)
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    return Counter(
        (
            rows[key][0], len(cut[key][0]), len(cut[key][1]), groups[key].count("|"), len(links[key]),
            sum(count[p] == highest[p[1]] for p in links[key]), sum(count[p] for p in links[key]),
            hashlib.sha256(groups[key].encode()).hexdigest() if groups[key] else "", groups[key],
        )
        for key in cut
    )


@pytest.mark.parametrize("share", [2.0**-18, 0.01])
def test_documents(table, models, monkeypatch, share):
    """With a high share most pairs are joined, with a low one they are looked up in place."""
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", share)
    pick = random.Random(4)
    words = ["the", "house", "Überfluß", "naïve", "<|endoftext|>", "</s>", "x1y2", "日本語", "😀", "\t", "\n\n", "  ", "don't", "éé", "\x00", "12345"]
    rows = [(i, "".join(pick.choice(words) + pick.choice([" ", " ", ""]) for _ in range(pick.randint(1, 60)))) for i in range(60)]
    rows += [(61, None), (62, ""), (63, " "), (64, "under▁score"), (65, "again and again " * 300), (None, "no id"), (3, rows[3][1]), (3, "other text")]
    docs = table([(*r, 1) for r in rows], "doc_id long, text string, pairs int")
    assert Counter(tuple(r) for r in align_tokenizers(docs, *models).collect()) == brute_force(models, rows)


def test_empty_table(table, models):
    assert align_tokenizers(table([(1, "a")], "doc_id long, text string").where("doc_id = 2"), *models).collect() == []


def test_runs_are_jumped_and_groups_resolved():
    a, b = [1, 2, 3, 4, 5, 9, 10, 11, 12], [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    stretches, lasts, links = align(a, b)
    assert stretches == [0, 0, 5, 6, 8, 3]
    assert lasts == [5, 7]
    assert links == [5, 5, 5, 6, 5, 7]
