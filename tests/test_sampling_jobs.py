"""Jobs that write smaller or divided training plays, with the files they leave, and what training on them costs."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.plans import prep, training
from encore.sources.plays import read_split
from encore.sources.tables import VersionedTable


def rows_of(df):
    return Counter((r["user_id"], r["count"], r["track_id"]) for r in df.collect())


@pytest.fixture(scope="module")
def plays(spark, odd_root):
    return {split: rows_of(read_split(spark, odd_root, split)) for split in ("train", "validation", "test")}


def within(found, total, share):
    return abs(found - share * total) <= 5 * (share * (1 - share) * total) ** 0.5


def test_downsampled_training(spark, odd_root, scratch, plays):
    returned = rows_of(prep.downsample_training(spark, odd_root, scratch, fraction=0.2))
    written = rows_of(VersionedTable(spark, scratch).read())
    assert returned == written and not written - plays["train"]
    kept = {user for split in ("validation", "test") for user, _, _ in plays[split]} - {None}
    whole = Counter({r: n for r, n in plays["train"].items() if r[0] in kept})
    others = plays["train"] - whole
    assert not whole - written
    assert within((written - whole).total(), others.total(), 0.2)
    assert rows_of(prep.downsample_training(spark, odd_root, fraction=0.2)) == written


def test_prepared_sample(spark, odd_root, scratch, plays):
    returned = prep.prepare_sample(spark, odd_root, scratch, fraction=0.3).collect()
    sample, users, items = (VersionedTable(spark, f"{scratch}/{name}").read().collect() for name in ("sample", "user_index", "item_index"))
    assert Counter(returned) == Counter(sample)
    names = []
    for index, column in ((users, "user"), (items, "item")):
        assert sorted(r["idx"] for r in index) == list(range(len(index)))
        assert [r["label"] for r in sorted(index, key=lambda r: r["idx"])] == [r["label"] for r in sorted(index, key=lambda r: (-r["freq"], r["label"]))]
        names.append({r["idx"]: r["label"] for r in index})
    found = Counter((names[0][r["user"]], r["count"], names[1][r["item"]]) for r in sample)
    complete = Counter({r: n for r, n in plays["train"].items() if None not in (r[0], r[2])})
    assert not found - complete and within(found.total(), complete.total(), 0.3)


def test_held_out_items(spark, odd_root, scratch, plays):
    flagged = prep.hold_out_items(spark, odd_root, scratch, share=0.2).collect()
    cold = {r["track_id"] for r in flagged if r["cold"]}
    assert None not in cold and not cold & {r["track_id"] for r in flagged if not r["cold"]}
    assert within(len(cold), len({r["track_id"] for r in flagged}), 0.2)
    parts = {name: rows_of(VersionedTable(spark, f"{scratch}/{name}").read()) for name in ("warm", "cold")}
    assert parts["warm"] + parts["cold"] == plays["train"]
    assert {track for _, _, track in parts["cold"]} == cold


def test_what_smaller_training_sets_cost(spark, small_root):
    found = {r["training"]: r for r in training.compare_training_samples(spark, small_root, k=20).collect()}
    rows = [r for r in read_split(spark, small_root, "train").collect() if None not in tuple(r)]
    assert found["full"]["rows"] == len(rows) and within(found["sampled"]["rows"], len(rows), 0.1)
    assert found["sampled"]["users"] <= found["downsampled"]["users"] == found["full"]["users"] > 0
    assert all(0 <= r["map"] <= 1 for r in found.values())

    factors = {"user": {}, "track": {}}
    for r in training.train_and_save(spark, small_root).collect():
        factors[r["side"]][r["id"]] = np.array(r["features"], dtype=float)
    relevant = defaultdict(set)
    for r in read_split(spark, small_root, "validation").collect():
        if r["user_id"] in factors["user"] and r["track_id"] in factors["track"]:
            relevant[r["user_id"]].add(r["track_id"])
    tracks, precision = sorted(factors["track"]), []
    for user, wanted in relevant.items():
        best = sorted(tracks, key=lambda t: (-float(factors["track"][t] @ factors["user"][user]), t))[:20]
        hits = [i for i, t in enumerate(best, 1) if t in wanted]
        precision.append(sum(n / i for n, i in enumerate(hits, 1)) / len(wanted))
    assert found["full"]["map"] == pytest.approx(np.mean(precision))
