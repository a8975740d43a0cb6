"""Exact and near copies, test items and mixtures against brute force.  All texts are made up."""

import hashlib
import random
import re

from encore.llm.components import components
from encore.llm.contamination import contained_items
from encore.llm.exact_copies import exact_copies
from encore.llm.mixture import mix_sources
from encore.llm.near_copies import near_copies, neighbourhoods, links, signatures

ODD = [(900, None), (901, ""), (902, " \n"), (903, "w " * 4000), (904, "w w"), (905, "W w")]


def test_exact_copies(table):
    pick = random.Random(1)
    base = ["".join(pick.choice("ab é") for _ in range(n)) for n in (0, 1, 7, 8, 9, 30, 31, 64, 65)]
    rows = [(i, "".join(c + " " * pick.randint(0, 1) for c in pick.choice(base))) for i in range(80)] + ODD
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    expected = {d: (min(g)[1], len(g), d == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g}
    docs = table([(*r, 1) for r in rows], "doc_id long, text string, name long")
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs, block=8).collect()} == expected
    assert exact_copies(docs.limit(0)).count() == 0


def test_repeated_rows_count_one_by_one(table):
    docs = table([(1, "a b"), (1, "a b"), (None, "ab"), (2, "c")], "doc_id long, text string")
    found = sorted(((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(docs).collect()))
    assert found == [(0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True)]


def shingled(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def varied(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = str(pick.random())
    return " ".join(words)


def test_near_copies(table):
    pick = random.Random(2)
    bases = [[str(pick.randrange(10**6)) for _ in range(150)] for _ in range(5)]
    rows = [(i, varied(pick, pick.choice(bases), pick.randint(0, 6))) for i in range(120)] + ODD
    sets, root = {d: shingled(t) for d, t in rows}, {d: d for d, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    docs = table(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_copies(docs).collect()} == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    assert near_copies(docs.limit(0)).count() == 0


def test_crowded_regions_lose_no_pair(table):
    """With room for few documents in a task, the blocks of a crowded region still meet each other."""
    words = [str(i) for i in range(400)]
    docs = table([(i, " ".join([*words, str(i)])) for i in range(40)], "doc_id long, text string")
    groups = neighbourhoods(signatures(docs), crowd=8)
    assert groups.groupBy("region").count().agg({"count": "max"}).first()[0] < 40
    found = components(links(docs, groups, 5, 85)).collect()
    assert len(found) == 40 and {r["component_id"] for r in found} == {0}


def test_crowded_regions_find_pairs_near_the_threshold(table):
    """Of 2000 pairs with four fifths of their shingles in common, at most a few are missed where every region is crowded."""
    pick = random.Random(10)
    line = lambda n: " ".join(str(pick.randrange(10**9)) for _ in range(n))
    rows = []
    for i in range(2000):
        start = line(84)  # 80 shingles in common, 10 of each document's own
        rows += [(2 * i, f"{start} {line(10)}"), (2 * i + 1, f"{start} {line(10)}")]
    groups = neighbourhoods(signatures(table(rows, "doc_id long, text string")), crowd=1)
    met = {}
    for r in groups.collect():
        met.setdefault(r["region"], set()).add(r["doc_id"])
    found = {d // 2 for docs in met.values() for d in docs if d ^ 1 in docs}
    assert len(found) >= 1995


def test_components_of_a_chain(table):
    chain = table([(i, i + 1) for i in range(30)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r["id"]: r["component_id"] for r in components(chain).collect()} == {**{i: 0 for i in range(31)}, 100: 100, 101: 100}


def test_contained_items(table):
    pick = random.Random(3)
    line = lambda n: " ".join(pick.choice("abcdefgh") + str(pick.randrange(50)) for _ in range(n))
    items = [(i, line(pick.choice([3, 5, 12, 40, 200]))) for i in range(30)] + [(90, None), (91, "")]
    rows = [(i, " ".join([line(50), varied(pick, items[pick.randrange(30)][1].split(), pick.randint(0, 2)).upper(), line(30)])) for i in range(80)]
    rows += [(200, items[0][1]), (201, None), (202, "")]
    expected = {(d, i) for d, t in rows for i, q in items if shingled(q) and len(shingled(q) & shingled(re.sub(r"[^\w\s]", " ", t or ""))) >= 0.8 * len(shingled(q))}
    found = contained_items(table(rows, "doc_id long, text string"), table(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert contained_items(table(rows, "doc_id long, text string"), table([], "item_id long, text string")).count() == 0


def test_mixture(table):
    pick = random.Random(4)
    rows = [(i, "w " * pick.randint(0, 80), pick.choice("aaaaaaabcdE") if i % 9 else None) for i in range(400)] + [(900, None, "a"), (901, "", "tiny"), (902, "w", "tiny")]
    docs = table(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, shard_words=2000).collect()
    again = mix_sources(docs.repartition(7), shard_words=2000).collect()
    assert sorted(found) == sorted(again) and len(found) == len(rows)
    source, taken, size, target = {r[0]: r[2] for r in rows}, {}, {}, {}
    for r in found:
        s = source[r["doc_id"]]
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s], size[s], target[s] = taken.get(s, 0) + r["taken"], size.get(s, 0) + r["size"], r["target"]
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and weight[s] * level > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in names:
        assert abs(target[s] - (2 * size[s] if s in full else weight[s] * level)) < 1e-6
        assert abs(taken[s] - target[s]) <= 20
    assert mix_sources(docs.limit(0)).count() == 0
