"""Jobs around trained implicit-ALS models: training, bundles, evaluation and search."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.vectors import dot
from encore.operators import model as als
from encore.operators.indexing import apply_id_index, fit_index
from encore.operators.metrics import mean_ranking_metrics, per_user_ranking_metrics, rmse
from encore.operators.sampling import DEFAULT_SEED, downsample, row_chance, sample_rows
from encore.operators.topk import top_k
from encore.operators.tuning import MAP_GRID, RMSE_GRID, param_grid, pick_best, run_search
from encore.session import fresh_path
from encore.sources.plays import read_split
from encore.sources.tables import VersionedTable
from encore.plans.encoding import ground_truth
from encore.plans.inputs import default_bundle, kept_path, splits


def train_model(spark: SparkSession, root: str, params: als.AlsParams = als.AlsParams()) -> als.TrainedModel:
    """Dictionaries and implicit ALS fitted on the training plays of ``root`` (not saved)."""
    return als.train(read_split(spark, root, "train"), params)


def train_and_save(
    spark: SparkSession,
    root: str,
    bundle: str | None = None,
    params: als.AlsParams = als.AlsParams(),
    overwrite: bool = False,
) -> DataFrame:
    """Train on the training plays and save model and dictionaries as one bundle.

    Returns the saved factors ``(side, id, idx, features)`` read back from the
    bundle.  By default it is saved where later jobs on the same plays look for
    it; a bundle of the same plays and settings that is there already is
    returned.  One at an explicit path is only replaced with ``overwrite=True``.
    """
    path = bundle or _default_bundle(spark, root, params)
    if not bundle and not overwrite and als.bundle_exists(spark, path):
        return als.load_bundle(spark, path).factor_table()
    trained = train_model(spark, root, params)
    try:
        als.save_bundle(spark, path, trained, overwrite=overwrite)
    except als.BundleExists:
        if bundle:
            raise
    return als.load_bundle(spark, path).factor_table()


def _default_bundle(spark: SparkSession, root: str, params: als.AlsParams) -> str:
    changed = {k: v for k, v in vars(params).items() if v != getattr(als.AlsParams(), k)}
    return default_bundle(spark, root, **changed)


def trained_bundle(spark: SparkSession, root: str, bundle: str | None = None) -> tuple[str, als.TrainedModel]:
    """The bundle at ``bundle`` (or the folder's default bundle), trained and saved first if missing."""
    path = bundle or default_bundle(spark, root)
    if not als.bundle_exists(spark, path):
        try:
            als.save_bundle(spark, path, train_model(spark, root))
        except als.BundleExists:
            pass  # another job saved it meanwhile; use theirs
    return path, als.load_bundle(spark, path)


def export_factors(spark: SparkSession, root: str, bundle: str | None = None) -> DataFrame:
    """User and track factors keyed by the original ids, written as Parquet beside the bundle."""
    path, trained = trained_bundle(spark, root, bundle)
    table = VersionedTable(spark, f"{path}/exports")
    table.commit(trained.factor_table().select("side", "id", "features"))
    return table.read()


def score_with_saved_model(spark: SparkSession, root: str, bundle: str | None = None) -> DataFrame:
    """Reload the bundle (checking its parts agree) and score every scorable validation play."""
    path, _ = trained_bundle(spark, root, bundle)
    trained = als.load_bundle(spark, path)
    validation = read_split(spark, root, "validation")
    users = trained.user_factors().select("user_id", F.col("features").alias("_u"))
    items = trained.item_factors().select("track_id", F.col("features").alias("_i"))
    return (
        validation.join(users, "user_id")
        .join(items, "track_id")
        .select("user_id", "track_id", "count", dot(F.col("_u"), F.col("_i")).cast("float").alias("prediction"))
    )


def evaluate_model(trained: als.TrainedModel, held_out: DataFrame, k: int = 500) -> DataFrame:
    """MAP, precision@k, NDCG@k and users of top-k lists for held-out users with factors."""
    users = trained.user_factors().drop("idx")
    items = trained.item_factors().drop("idx")
    rel = (
        held_out.join(users.select("user_id"), "user_id", "left_semi")
        .join(items.select("track_id"), "track_id", "left_semi")
        .select("user_id", "track_id")
        .distinct()
    )
    slots = top_k(users.join(rel.select("user_id").distinct(), "user_id", "left_semi"), items, k)
    return mean_ranking_metrics(per_user_ranking_metrics(slots, rel, k), k)


def evaluate_trained_model(spark: SparkSession, root: str, bundle: str | None = None, out: str | None = None) -> DataFrame:
    """Top-500 evaluation of the saved model on the test users; writes the metric table."""
    _, trained = trained_bundle(spark, root, bundle)
    metrics = evaluate_model(trained, read_split(spark, root, "test"))
    table = VersionedTable(spark, out or fresh_path(spark, "evaluate_trained_model"))
    table.commit(metrics.coalesce(1))
    return table.read()


COUNT_STRATEGIES = ("raw", "log", "drop_below_2")


def transform_counts(plays: DataFrame, strategy: str) -> DataFrame:
    """Training rows under one count strategy, as ``count`` (double)."""
    rows = plays.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("count").isNotNull())
    if strategy == "raw":
        return rows.withColumn("count", F.col("count").cast("double"))
    if strategy == "log":
        return rows.where(F.col("count") >= 0).withColumn("count", F.log1p(F.col("count").cast("double")))
    if strategy == "drop_below_2":
        return rows.where(F.col("count") >= 2).withColumn("count", F.col("count").cast("double"))
    raise ValueError(f"unknown count strategy {strategy!r}")


def compare_count_strategies(spark: SparkSession, root: str, params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Train once per count strategy and score each model on the same untransformed test truth."""
    train, _, test = splits(spark, root)
    parts = []
    for strategy in COUNT_STRATEGIES:
        trained = als.train(transform_counts(train, strategy), params)
        metrics = evaluate_model(trained, test).checkpoint(eager=True)
        parts.append(metrics.select(F.lit(strategy).alias("strategy"), "metric", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_sets(train: DataFrame, validation: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The plays of :func:`compare_training_samples` by name, without those that lack an id or a count.

    Only the downsampled ones are copied, as they take a join; the others are read
    again from the files, where each row's place decides whether it is in the sample.
    """
    complete = "user_id is not null and track_id is not null and count is not null"
    return {
        "full": train.where(complete),
        "downsampled": downsample(train, validation, test, 0.05, seed).where(complete).checkpoint(),
        "sampled": sample_rows(train, 0.1, seed).where(complete),
    }


def compare_training_samples(
    spark: SparkSession, root: str, params: als.AlsParams = als.AlsParams(), k: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """What training on less data costs: one row for each training set, all measured on the same validation plays.

    ``full`` is all training plays, ``downsampled`` those of evaluation users with a
    twentieth of the rest, and ``sampled`` a tenth of all rows.  ``rows`` is the size
    of the set, ``users`` how many of the validation users its model knows, and
    ``map`` the mean average precision of their top-``k`` lists, where a user whom the
    model does not know counts as 0.
    """
    train, validation, test = splits(spark, root)
    _, full = trained_bundle(spark, root) if params == als.AlsParams() else ("", als.train(train, params))
    relevant = (
        validation.join(full.user_factors().select("user_id"), "user_id", "left_semi")
        .join(full.item_factors().select("track_id"), "track_id", "left_semi")
        .select("user_id", "track_id").distinct().checkpoint()
    )
    rows = []
    for name, plays in training_sets(train, validation, test, seed).items():
        model = full if name == "full" else als.train(plays, params)
        users = model.user_factors().drop("idx").join(relevant, "user_id", "left_semi").checkpoint()
        found = per_user_ranking_metrics(top_k(users, model.item_factors().drop("idx"), k), relevant, k)
        rows.append((name, plays.count(), users.count(), found.agg(F.avg("ap")).first()[0]))
    return spark.createDataFrame(rows, "training string, rows long, users long, map double")


def _rmse_evaluator(ratings: DataFrame, validation: DataFrame):
    blocks = als.auto_blocks(ratings.count())

    def evaluate(params: als.AlsParams) -> float | None:
        model = als.fit_als(ratings, params, blocks=blocks)
        scored = model.transform(validation)
        return rmse(scored, prediction="prediction", label="count").first()["rmse"]

    return evaluate


def tune_by_rmse(
    spark: SparkSession,
    root: str,
    log_path: str | None = None,
    bundle: str | None = None,
    fraction: float = 0.1,
    seed: int = als.DEFAULT_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """48-point search on a 10% training sample, scored by validation RMSE; saves the best model.

    Dictionaries are fitted on the sample.  The trial log at ``log_path``
    makes the search resumable.
    """
    train, validation, _ = splits(spark, root)
    sample = sample_rows(train, fraction, seed).checkpoint(eager=True)
    index = fit_index(sample)
    ratings = als.training_ratings(apply_id_index(sample.where(F.col("count").isNotNull()), index)).checkpoint(eager=True)
    val = apply_id_index(validation.where(F.col("count").isNotNull()), index).select("user", "item", "count").checkpoint(eager=True)
    grid = param_grid(*RMSE_GRID, base=als.AlsParams(seed=seed))
    log_path = log_path or kept_path(spark, root, "tune_by_rmse_trials", ("train", "validation"), fraction=fraction, seed=seed, grid=RMSE_GRID)
    trials = pick_best(run_search(spark, grid, _rmse_evaluator(ratings, val), "rmse", log_path, parallelism), lowest=True)
    _save_best(spark, trials, index, ratings, bundle or f"{log_path}-best", seed)
    return trials.select("trial", "rank", "reg_param", "alpha", "metric", "value", "best")


def _save_best(spark: SparkSession, trials: DataFrame, index, ratings: DataFrame, path: str, seed: int) -> None:
    best = trials.where("best").first()
    if best is None:
        return
    params = als.AlsParams(rank=best["rank"], reg_param=best["reg_param"], alpha=best["alpha"], seed=seed)
    model = als.fit_als(ratings, params)
    als.save_bundle(spark, path, als.TrainedModel(model, index, params), overwrite=True)


def map_at_k(model, relevant: DataFrame, k: int) -> float | None:
    """Mean AP of top-k lists (ties by smaller item number) for users of ``relevant (user, item)``."""
    users = model.userFactors.withColumnRenamed("id", "user").join(relevant.select("user").distinct(), "user", "left_semi")
    items = model.itemFactors.withColumnRenamed("id", "item")
    slots = top_k(users, items, k, query_key="user", item_key="item")
    per_user = per_user_ranking_metrics(slots, relevant, k, user_col="user", item_col="item")
    return per_user.agg(F.avg("ap")).first()[0]


def search_by_map(
    spark: SparkSession,
    ratings: DataFrame,
    relevant: DataFrame,
    log_path: str,
    k: int = 50,
    seed: int = als.DEFAULT_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """Grid search scored by MAP@k on ``relevant (user, item)`` pairs; trials with ``best``."""
    blocks = als.auto_blocks(ratings.count())

    def evaluate(params: als.AlsParams) -> float | None:
        return map_at_k(als.fit_als(ratings, params, blocks=blocks), relevant, k)

    points = param_grid(*MAP_GRID, base=als.AlsParams(seed=seed))
    return pick_best(run_search(spark, points, evaluate, "map", log_path, parallelism), lowest=False)


def tune_by_map(
    spark: SparkSession,
    root: str,
    log_path: str | None = None,
    bundle: str | None = None,
    seed: int = als.DEFAULT_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """27-point search scored by MAP of top-50 lists on validation users; saves the best model."""
    train, validation, _ = splits(spark, root)
    index = fit_index(train)
    ratings = als.training_ratings(apply_id_index(train.where(F.col("count").isNotNull()), index)).checkpoint(eager=True)
    relevant = apply_id_index(validation, index).select("user", "item").distinct().checkpoint(eager=True)
    log_path = log_path or kept_path(spark, root, "tune_by_map_trials", ("train", "validation"), seed=seed, grid=MAP_GRID)
    trials = search_by_map(spark, ratings, relevant, log_path, seed=seed, parallelism=parallelism)
    _save_best(spark, trials, index, ratings, bundle or f"{log_path}-best", seed)
    return trials.select("trial", "rank", "reg_param", "alpha", "metric", "value", "best")


def _fold_rmse(fold, params: als.AlsParams) -> float | None:
    fit_rows, held, blocks = fold
    model = als.fit_als(fit_rows, params, blocks=blocks)
    return rmse(model.transform(held), label="count").first()["rmse"]


def cross_validate(
    spark: SparkSession,
    root: str,
    log_path: str | None = None,
    bundle: str | None = None,
    folds: int = 3,
    seed: int = als.DEFAULT_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """Three-fold cross-validated RMSE over the 48-point grid; refits the best on all rows and saves it.

    Rows (not pairs) are assigned to folds by a seeded hash of their place in
    the files.  Each fold's model trains on the summed pairs of the other
    folds and is scored on the held fold's rows that have both factors.  The
    trial log at ``log_path`` makes the search resumable.
    """
    train = read_split(spark, root, "train")
    rows = train.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("count").isNotNull())
    index = fit_index(rows)
    encoded = (
        apply_id_index(rows.withColumn("fold", F.floor(row_chance(rows, seed) * folds).cast("int")), index)
        .select("user", "item", "count", "fold")
        .checkpoint(eager=True)
    )
    fold_data = []
    for f in range(folds):
        fit_rows = als.training_ratings(encoded.where(F.col("fold") != f)).checkpoint(eager=True)
        held = encoded.where(F.col("fold") == f).select("user", "item", "count")
        fold_data.append((fit_rows, held, als.auto_blocks(fit_rows.count())))

    def evaluate(params: als.AlsParams) -> float | None:
        # The folds of one grid point are fitted concurrently as well.
        with ThreadPoolExecutor(max_workers=folds) as pool:
            values = list(pool.map(lambda fold: _fold_rmse(fold, params), fold_data))
        if any(v is None for v in values):
            return None
        return sum(values) / len(values)

    grid = param_grid(*RMSE_GRID, base=als.AlsParams(seed=seed))
    log_path = log_path or kept_path(spark, root, "cross_validate_trials", folds=folds, seed=seed, grid=RMSE_GRID)
    trials = pick_best(run_search(spark, grid, evaluate, "rmse", log_path, parallelism), lowest=True)
    all_ratings = als.training_ratings(encoded).checkpoint(eager=True)
    _save_best(spark, trials, index, all_ratings, bundle or default_bundle(spark, root) + "-cv", seed)
    return trials.select("trial", "rank", "reg_param", "alpha", "value", "best")


def run_full_workflow(spark: SparkSession, root: str, base: str | None = None, seed: int = als.DEFAULT_SEED) -> DataFrame:
    """The whole lifecycle on one folder of play tables.

    Downsample the training plays, train a first model (its dictionaries fix
    the numbering), build validation and test truth tables, search the MAP
    grid on validation, retrain on all training plays with the chosen settings,
    save the final bundle and evaluate it on the test users.  Returns ``(stage, metric,
    value)`` rows: the chosen settings and the test metrics.
    """
    base = base or fresh_path(spark, "workflow")
    train, validation, test = splits(spark, root)
    small_table = VersionedTable(spark, f"{base}/train_small")
    small_table.commit(downsample(train, validation, test, 0.05, seed))
    small = small_table.read()
    first = als.train(small, als.AlsParams(seed=seed))
    als.save_bundle(spark, f"{base}/first_bundle", first)
    for name, held in (("validation", validation), ("test", test)):
        VersionedTable(spark, f"{base}/{name}_truth").commit(ground_truth(held, first.index))
    ratings = als.training_ratings(apply_id_index(small.where(F.col("count").isNotNull()), first.index)).checkpoint(eager=True)
    truth = VersionedTable(spark, f"{base}/validation_truth").read()
    relevant = truth.select("user", F.explode("relevant").alias("item")).distinct().checkpoint(eager=True)
    trials = search_by_map(spark, ratings, relevant, f"{base}/trials", seed=seed)
    best = trials.where("best").first()
    params = als.AlsParams(rank=best["rank"], reg_param=best["reg_param"], alpha=best["alpha"], seed=seed)
    final = als.train(train, params)
    als.save_bundle(spark, f"{base}/final_bundle", final)
    metrics = evaluate_model(als.load_bundle(spark, f"{base}/final_bundle"), test)
    chosen = spark.createDataFrame(
        [("chosen", "rank", float(params.rank)), ("chosen", "reg_param", params.reg_param), ("chosen", "alpha", params.alpha)],
        "stage string, metric string, value double",
    )
    return chosen.unionByName(metrics.select(F.lit("test").alias("stage"), "metric", "value"))
