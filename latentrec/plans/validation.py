"""Jobs that evaluate models and tune hyperparameters on held-out ratings."""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.hashing import DEFAULT_SEED
from latentrec.functions.metrics import pooled_rmse, rmse
from latentrec.operators import evaluation, scoring, splitting
from latentrec.operators.als import AlsSettings, fit_als, rating_blocks
from latentrec.operators.alternation import Epoch, epoch_errors
from latentrec.operators.descent import SgdSettings, Trial
from latentrec.operators.evaluation import mean_rating
from latentrec.operators.joint_sgd import fit_joint
from latentrec.operators.neighbourhood import predict_from_neighbours
from latentrec.operators.recommend import rank_among_unrated
from latentrec.operators.sgd import alternating_epochs, fit_frozen
from latentrec.operators.skew import lookup_join
from latentrec.operators.trials import evaluate_trials
from latentrec.plans.reports import flag_lowest, report
from latentrec.schema import Factors
from latentrec.scratch import materialize, new_shared_path
from latentrec.session import run_in_parallel
from latentrec.sources.catalog import Catalog
from latentrec.sources.model_store import ModelStore

_TRAIN_FOLD, _TEST_FOLD = 0, 1


def _load_train_test_split(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[DataFrame, DataFrame]:
    splits = splitting.write_split(Catalog(spark, data_dir).ratings(), seed=seed)
    return splits["train"], splits["test"]


def _load_holdout_folds(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    fold = F.when(splitting.split_name(seed=seed) == "test", _TEST_FOLD).otherwise(
        _TRAIN_FOLD
    )
    return materialize(
        Catalog(spark, data_dir).ratings().withColumn("fold", fold), "folds"
    )


def baseline_holdout(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the holdout RMSE of the global, user and movie mean baselines.

    Returns one row per ``predictor``: ``n_test``, ``rmse`` and ``n_fallback``, the number of
    predictions that fell back to the global mean.
    """
    is_test = splitting.split_name(seed=seed) == "test"
    return evaluation.baseline_errors(Catalog(spark, data_dir).ratings(), is_test)


def bias_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 5.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the holdout RMSE of user and movie biases alone, as a baseline for factor models.

    Returns one row: ``n_test``, ``mean_rmse`` (the RMSE of the global mean) and ``rmse``.
    """
    train, test = _load_train_test_split(spark, data_dir, seed)
    return scoring.predict_bias_baseline(test, train, damping).agg(
        F.count("*").alias("n_test"),
        rmse("global_mean").alias("mean_rmse"),
        rmse().alias("rmse"),
    )


def cold_start_report(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count test ratings left unscored because their user or movie is not in the training set.

    Returns one row per combination of ``user_known`` and ``movie_known``, with its rating count,
    distinct id counts and ``test_share``.
    """
    return evaluation.cold_start_breakdown(
        *_load_train_test_split(spark, data_dir, seed)
    )


def als_transform(
    spark: SparkSession, data_dir: str, *, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Predict held-out ratings with alternating least squares (ALS), dropping unknown ids.

    Returns the remaining test ratings with their ``prediction``.
    """
    train, test = _load_train_test_split(spark, data_dir, settings.seed)
    return scoring.predict(test, fit_als(train, settings), how="inner")


def sgd_joint_holdout(
    spark: SparkSession, data_dir: str, *, settings: SgdSettings = SgdSettings()
) -> DataFrame:
    """Predict held-out ratings with joint SGD, where each rating updates both of its vectors.

    Returns the test ratings whose user and movie are both in the training set, with ``prediction``.
    """
    train, test = _load_train_test_split(spark, data_dir, settings.seed)
    return scoring.predict(test, fit_joint(train, settings), how="inner")


def neighbourhood_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    shrinkage: float = 10.0,
    damping: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict held-out ratings with item-based collaborative filtering.

    ``shrinkage`` reduces the similarity of movies with few ratings, and ``damping`` regularizes
    predictions towards the movie's mean. Returns the test ratings whose user and movie are both in
    the training set, with ``prediction``.
    """
    train, test = _load_train_test_split(spark, data_dir, seed)
    return predict_from_neighbours(test, train, shrinkage, damping)


def sgd_temporal_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SgdSettings = SgdSettings(),
    train_share: float = 0.8,
) -> DataFrame:
    """Train on earlier ratings and test on later ones to simulate production use.

    Returns one row: ``cutoff`` (the latest training timestamp), ``n_train``, ``n_test``,
    ``n_scored`` and ``rmse``.
    """
    ratings = Catalog(spark, data_dir).ratings()
    cutoff = F.lit(splitting.time_cutoff(ratings, train_share)).cast("bigint")
    is_train = F.col("rated_at") <= cutoff
    train = ratings.filter(is_train)
    test = ratings.filter(~is_train)
    metrics = scoring.predict_nonzero(test, fit_frozen(train, settings)).agg(
        F.count("*").alias("n_test"),
        F.count("prediction").alias("n_scored"),
        rmse().alias("rmse"),
    )
    n_train = train.agg(F.count("*")).scalar()
    return metrics.select(cutoff.alias("cutoff"), n_train.alias("n_train"), "*")


def sgd_leave_last_out(
    spark: SparkSession, data_dir: str, *, settings: SgdSettings = SgdSettings()
) -> DataFrame:
    """Hold out each user's last rated movie, train on the rest, and rank the held-out movie.

    Returns, for each user with at least two distinct movies, the held-out ``movie_id``, its
    ``score`` and its ``pos`` among the user's unrated movies.
    """
    ratings = Catalog(spark, data_dir).ratings()
    held_out = materialize(splitting.latest_movies(ratings), "hidden")
    joined = lookup_join(
        ratings, {"user_id": held_out.withColumnRenamed("movie_id", "hidden_id")}
    )
    train = materialize(
        joined.filter("NOT movie_id <=> hidden_id").drop("hidden_id"), "train"
    )
    return rank_among_unrated(held_out, fit_frozen(train, settings), train)


def sgd_cross_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SgdSettings = SgdSettings(),
    n_folds: int = 5,
) -> DataFrame:
    """Estimate RMSE with k-fold cross-validation, training all fold models in one batch.

    Returns ``fold_no``, ``n_test``, ``n_scored`` and ``rmse``.
    """
    fold = splitting.fold_number(n_folds, settings.seed)
    ratings = materialize(
        Catalog(spark, data_dir).ratings().withColumn("fold", fold), "folds"
    )
    trials = [Trial(settings, held_out_fold=fold_no) for fold_no in range(n_folds)]
    metrics = (
        evaluate_trials(ratings, trials, settings.seed)
        .filter("model_no = fold")
        .groupBy("fold")
        .agg(F.sum("n_scored").alias("n_scored"), pooled_rmse().alias("rmse"))
    )
    return (
        report(spark, [(fold_no,) for fold_no in range(n_folds)], "fold int")
        .join(ratings.groupBy("fold").agg(F.count("*").alias("n_test")), "fold", "left")
        .join(metrics, "fold", "left")
        .fillna(0, ["n_test", "n_scored"])
        .withColumnRenamed("fold", "fold_no")
    )


def sgd_learning_curve(
    spark: SparkSession, data_dir: str, *, settings: SgdSettings = SgdSettings()
) -> DataFrame:
    """Compute the training and test RMSE after every pass, for tuning the number of passes.

    Returns ``n_passes`` (starting at 0), ``train_rmse`` and ``test_rmse``.
    """
    ratings = _load_holdout_folds(spark, data_dir, settings.seed)
    metrics = (
        evaluate_trials(
            ratings, [Trial(settings, _TEST_FOLD, every_pass=True)], settings.seed
        )
        .groupBy(F.col("model_no").alias("n_passes"))
        .agg(
            pooled_rmse(F.col("fold") == _TRAIN_FOLD).alias("train_rmse"),
            pooled_rmse(F.col("fold") == _TEST_FOLD).alias("test_rmse"),
        )
    )
    pass_counts = report(
        spark, [(n,) for n in range(settings.passes + 1)], "n_passes int"
    )
    return pass_counts.join(metrics, "n_passes", "left")


def sgd_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (8, 15),
    penalties: Sequence[float] = (0.02, 0.1),
    step_sizes: Sequence[float] = (0.005, 0.01),
    settings: SgdSettings = SgdSettings(),
) -> DataFrame:
    """Grid-search rank, penalty and step size by holdout RMSE, training all models in one batch.

    Returns one row per combination, with ``n_scored``, ``rmse`` and ``is_best``.
    """
    grid = list(product(sorted(ranks), sorted(penalties), sorted(step_sizes)))
    trials = [
        Trial(
            replace(settings, rank=rank, penalty=penalty, step_size=step_size),
            _TEST_FOLD,
        )
        for rank, penalty, step_size in grid
    ]
    metrics = (
        evaluate_trials(
            _load_holdout_folds(spark, data_dir, settings.seed), trials, settings.seed
        )
        .filter(F.col("fold") == _TEST_FOLD)
        .groupBy("model_no")
        .agg(F.sum("n_scored"), pooled_rmse())
    )
    metrics_by_model = {model_no: values for model_no, *values in metrics.collect()}
    rows = [
        (n + 1, *params, *metrics_by_model.get(n, (0, None)))
        for n, params in enumerate(grid)
    ]
    return report(
        spark,
        flag_lowest(rows),
        "setting_no int, n_factors int, penalty double, step_size double, n_scored bigint,"
        " rmse double, is_best boolean",
    )


def als_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = (8, 15),
    penalties: Sequence[float] = (0.03, 0.1, 0.3),
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Grid-search the ALS rank and regularization penalty by holdout RMSE.

    Returns one row per combination, with the global mean baseline ``mean_rmse``, ``train_rmse``,
    ``test_rmse`` and ``is_best``.
    """
    train, test = _load_train_test_split(spark, data_dir, settings.seed)
    global_mean = F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")
    ratings = train.selectExpr("*", "false AS is_test").union(
        test.selectExpr("*", "true")
    )
    is_test = F.col("is_test")

    def fit_and_evaluate(params: tuple[int, float]) -> tuple:
        model = fit_als(
            train, replace(settings, rank=params[0], penalty=params[1]), blocks
        )
        metrics = scoring.predict(ratings, model, how="inner").agg(
            F.count_if(is_test),
            rmse(F.when(is_test, global_mean)),
            rmse(F.when(~is_test, F.col("prediction"))),
            rmse(F.when(is_test, F.col("prediction"))),
        )
        return (*params, *metrics.first())

    with rating_blocks(train, max(ranks, default=settings.rank)) as blocks:
        results = run_in_parallel(
            spark, fit_and_evaluate, product(sorted(ranks), sorted(penalties))
        )
    return report(
        spark,
        flag_lowest([(n, *result) for n, result in enumerate(results, start=1)]),
        "setting_no int, n_factors int, penalty double, n_scored bigint, mean_rmse double,"
        " train_rmse double, test_rmse double, is_best boolean",
    )


def sgd_early_stopping(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: SgdSettings = SgdSettings(),
    min_gain: float = 0.001,
    output_dir: str | None = None,
) -> DataFrame:
    """Train with alternating SGD and early stopping, and save the best model.

    Training stops after the first epoch that improves holdout RMSE by less than ``min_gain``.
    Returns one row per completed epoch: ``round_no``, ``rmse`` and ``is_best``.
    """
    train, test = _load_train_test_split(spark, data_dir, settings.seed)

    def compute_holdout_rmse(epoch: Epoch) -> float | None:
        [(error,)] = epoch_errors(epoch).agg(pooled_rmse()).collect()
        return error

    errors = []
    with closing(alternating_epochs(train, settings, held_out=test)) as epochs:
        for epoch_no, epoch in zip(range(1, settings.passes + 1), epochs):
            prev_error, error = errors[-1] if errors else None, compute_holdout_rmse(
                epoch
            )
            gain = None if None in (prev_error, error) else prev_error - error
            if epoch_no == 1 or (gain is not None and gain > 0):
                best_epoch_no, best_epoch = epoch_no, epoch
            errors.append(error)
            if epoch_no > 1 and (best_epoch_no < epoch_no or gain < min_gain):
                break
    metadata = {
        "method": "alternating",
        **asdict(replace(settings, passes=best_epoch_no)),
    }
    ModelStore(spark, output_dir or new_shared_path(spark, "model")).save(
        best_epoch.factors(), metadata
    )
    rows = flag_lowest(list(enumerate(errors, start=1)))
    return report(spark, rows, "round_no int, rmse double, is_best boolean")


def _train_sgd_and_als(
    train: DataFrame, sgd: SgdSettings, als: AlsSettings
) -> dict[str, Factors]:
    """Train SGD and ALS models in parallel and return them keyed by prediction column name."""
    fit_fns = [lambda: fit_frozen(train, sgd), lambda: fit_als(train, als)]
    models = run_in_parallel(train.sparkSession, lambda fit: fit(), fit_fns)
    return dict(zip(["sgd_prediction", "als_prediction"], models))


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    sgd: SgdSettings = SgdSettings(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compare SGD, ALS and the global mean baseline on the same test ratings.

    Returns one row: ``n_compared``, ``mean_rmse``, ``sgd_rmse`` and ``als_rmse``.
    """
    train, test = _load_train_test_split(spark, data_dir, sgd.seed)
    scored = scoring.predict_with_models(test, _train_sgd_and_als(train, sgd, als))
    return scored.withColumn("mean", mean_rating(train)).agg(
        F.count("*").alias("n_compared"),
        rmse("mean").alias("mean_rmse"),
        rmse("sgd_prediction").alias("sgd_rmse"),
        rmse("als_prediction").alias("als_rmse"),
    )


def blend_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    sgd: SgdSettings = SgdSettings(),
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit SGD and ALS blend weights on a tuning set and apply them to the test set.

    Returns the test ratings that both models can score, with each prediction and ``blended``.
    """
    weights = {"train": 0.7, "tune": 0.1, "test": 0.2}
    splits = splitting.write_split(
        Catalog(spark, data_dir).ratings(), weights, sgd.seed
    )
    models = _train_sgd_and_als(splits["train"], sgd, als)
    # Score both splits together so the factor vectors are shuffled only once.
    tune = splits["tune"].selectExpr("*", "false is_test")
    test = splits["test"].selectExpr("*", "true")
    scored = materialize(
        scoring.predict_with_models(tune.union(test), models), "predictions"
    )
    blend = evaluation.fit_blend(scored.filter("NOT is_test"), list(models))
    return scored.filter("is_test").drop("is_test").withColumn("blended", blend)
