from collections import Counter, defaultdict

from encore.sources.plays import PLAY_SCHEMA
from encore.streaming.jobs import compact_totals, read_ingested, read_totals, start_ingest, start_totals

# Made-up plays with nulls, repeated pairs, identical rows and bad counts.
PARTS = [
    [("a", 1, "x"), ("a", 1, "x"), ("a", 3, "y"), (None, 2, "x"), ("b", None, "x")],
    [("b", 2, "y"), ("a", 0, "x"), ("c", 1, None), ("b", 4, "y")],
    [("c", 5, "x"), ("a", -1, "z"), ("a", 2, "x")],
]


def write_part(spark, folder, i):
    spark.createDataFrame(PARTS[i], PLAY_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def expected_pairs(rows):
    acc = defaultdict(lambda: [None, 0])
    for u, c, t in rows:
        if u is None or t is None:
            continue
        acc[(u, t)][1] += 1
        if c is not None:
            acc[(u, t)][0] = (acc[(u, t)][0] or 0) + c
    return {k: tuple(v) for k, v in acc.items()}


def test_totals_survive_a_restart_without_loss_or_double_counting(spark, scratch):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    write_part(spark, source, 0)
    run(start_totals(spark, f"{source}/*", out, ckpt, "pair"))
    write_part(spark, source, 1)
    write_part(spark, source, 2)
    run(start_totals(spark, f"{source}/*", out, ckpt, "pair"))
    got = {(r["user_id"], r["track_id"]): (r["count"], r["rows"]) for r in read_totals(spark, out, "pair").collect()}
    assert got == expected_pairs([r for p in PARTS for r in p])


def test_rollups_count_distinct_exactly(spark, scratch):
    source = f"{scratch}/in"
    for i in range(3):
        write_part(spark, source, i)
    rows = [r for p in PARTS for r in p]
    run(start_totals(spark, f"{source}/*", f"{scratch}/u", f"{scratch}/uc", "user"))
    users = {r["user_id"]: (r["rows"], r["plays"], r["tracks"]) for r in read_totals(spark, f"{scratch}/u", "user").collect()}
    exp = {}
    for u in {r[0] for r in rows if r[0] is not None}:
        mine = [r for r in rows if r[0] == u]
        counts = [c for _, c, _ in mine if c is not None]
        exp[u] = (len(mine), sum(counts) if counts else None, len({t for _, _, t in mine if t is not None}))
    assert users == exp
    run(start_totals(spark, f"{source}/*", f"{scratch}/t", f"{scratch}/tc", "track"))
    tracks = {r["track_id"]: (r["listeners"], r["rows"]) for r in read_totals(spark, f"{scratch}/t", "track").collect()}
    assert tracks["x"] == (3, 7)


def test_ingest_quarantines_each_invalid_row_once(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    write_part(spark, source, 0)
    run(start_ingest(spark, f"{source}/*", out, f"{scratch}/ckpt"))
    write_part(spark, source, 1)
    write_part(spark, source, 2)
    run(start_ingest(spark, f"{source}/*", out, f"{scratch}/ckpt"))
    clean = Counter(tuple(r) for r in read_ingested(spark, out, "clean").select("user_id", "count", "track_id").collect())
    bad = Counter(r["reason"] for r in read_ingested(spark, out, "quarantine").collect())
    rows = [r for p in PARTS for r in p]
    assert sum(clean.values()) + sum(bad.values()) == len(rows)
    assert clean[("a", 1, "x")] == 2
    assert bad == Counter({"null_user": 1, "null_count": 1, "bad_count": 2, "null_track": 1})


def test_compaction_keeps_the_merged_tables(spark, scratch):
    source = f"{scratch}/in"
    write_part(spark, source, 0)
    write_part(spark, source, 1)
    run(start_totals(spark, f"{source}/*", f"{scratch}/u", f"{scratch}/uc", "user"))
    before = sorted(map(tuple, read_totals(spark, f"{scratch}/u", "user").collect()), key=repr)
    compact_totals(spark, f"{scratch}/u", "user")
    assert sorted(map(tuple, read_totals(spark, f"{scratch}/u", "user").collect()), key=repr) == before
    write_part(spark, source, 2)
    run(start_totals(spark, f"{source}/*", f"{scratch}/u", f"{scratch}/uc", "user"))
    users = {r["user_id"]: (r["rows"], r["plays"], r["tracks"]) for r in read_totals(spark, f"{scratch}/u", "user").collect()}
    rows = [r for p in PARTS for r in p]
    a = [r for r in rows if r[0] == "a"]
    assert users["a"] == (len(a), sum(c for _, c, _ in a if c is not None), len({t for _, _, t in a if t is not None}))
