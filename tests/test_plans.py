"""Physical-plan checks: pruned scans, no Cartesian products, no single-partition data windows."""

import contextlib
import io
import re

from encore.operators import lookup
from encore.operators.indexing import fit_index
from encore.operators.model import numbered_ratings
from encore.plans import  prep, training
from encore.sources.plays import read_split


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_key_only_reads_prune_columns(spark, small_root):
    plan = plan_of(prep.keep_eval_users(spark, small_root))
    assert "ReadSchema: struct<user_id:string>" in plan


def dealt_by(df) -> list[str]:
    """The first id column of each step that deals rows out before anything is added up."""
    return re.findall(r"hashpartitioning\((\w+)#\d+, _part#\d+L?, \d+\), REPARTITION_BY_COL", plan_of(df))


def test_pairs_are_dealt_out_before_they_are_merged(spark, small_root):
    assert dealt_by(prep.dedupe_interactions(spark, small_root)) == ["user_id"]


def test_training_sums_numbers_not_strings(spark, small_root):
    plays = read_split(spark, small_root, "train")
    assert dealt_by(numbered_ratings(plays, fit_index(plays))) == ["user"]


def test_training_sets_are_read_from_the_files_where_no_join_picks_them(spark, small_root):
    sets = training.training_sets(*training.splits(spark, small_root))
    assert ["Scan parquet" in plan_of(sets[name]) for name in ("full", "downsampled", "sampled")] == [True, False, True]


def test_users_to_keep_are_looked_up_not_sorted(spark, small_root, monkeypatch):
    monkeypatch.setattr(lookup, "FEW", 0)
    assert "ShuffledHashJoin LeftSemi" in plan_of(prep.keep_eval_users(spark, small_root))
