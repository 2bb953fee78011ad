"""End-to-end jobs that read a directory of tab-separated rating files.

Malformed lines are counted and skipped; with ``strict``, the job fails on the first one.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.metrics import rmse
from latentrec.operators import scoring
from latentrec.operators.als import AlsSettings, fit_als
from latentrec.operators.descent import SgdSettings
from latentrec.operators.evaluation import mean_rating
from latentrec.operators.factors import smallest_ids
from latentrec.operators.ingest import parse_lines
from latentrec.operators.recommend import LIST_LENGTH, recommend
from latentrec.operators.sgd import fit_frozen
from latentrec.operators.splitting import split_name
from latentrec.schema import ITEM, RATING_COLUMNS, USER
from latentrec.scratch import materialize, new_shared_path
from latentrec.sources.rating_files import read_lines
from latentrec.sources.table_store import TableStore


class _SplitLines:
    """Rating file lines, parsed once and split into rejected, training and test sets."""

    def __init__(self, spark: SparkSession, input_dir: str, strict: bool, seed: int):
        parsed = parse_lines(read_lines(spark, input_dir), strict)
        split_label = F.when(F.isnull("failed_check"), split_name(seed=seed)).otherwise(
            "rejected"
        )
        self._lines = materialize(
            parsed.select(*RATING_COLUMNS, split_label.alias("set")), "lines"
        )
        self.train, self.test = (
            self._lines.filter(F.col("set") == s) for s in ("train", "test")
        )
        self.ratings = self._lines.filter("set != 'rejected'")

    def report(self, metrics: DataFrame) -> DataFrame:
        """Return each split's row count, followed by the columns of the single-row ``metrics``."""
        counts = self._lines.agg(
            *(
                F.count_if(F.col("set") == s).alias(f"n_{s}")
                for s in ("rejected", "train", "test")
            )
        )
        combined = counts.withColumn("measures", metrics.select(F.struct("*")).scalar())
        return combined.select(*counts.columns, "measures.*")


def sgd_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: SgdSettings = SgdSettings(),
    strict: bool = False,
) -> DataFrame:
    """Train an SGD model on an 80/20 split of the rating files and report the holdout RMSE.

    Returns one row: the counts of rejected lines and of training, test and scored ratings, and
    ``rmse``. A test rating is not scored if its user or movie is missing from the training set, or
    if its prediction is exactly 0.
    """
    splits = _SplitLines(spark, input_dir, strict, settings.seed)
    scored = scoring.transform(splits.test, fit_frozen(splits.train, settings))
    return splits.report(
        scored.agg(F.count("*").alias("n_scored"), rmse().alias("rmse"))
    )


def als_holdout(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    strict: bool = False,
) -> DataFrame:
    """Train an ALS model on an 80/20 split of the rating files and report the holdout RMSE.

    ``mean_rmse`` is the baseline error from predicting the training mean for the same ratings.
    Returns one row with the same counts as ``sgd_holdout``, then ``mean_rmse`` and ``rmse``.
    """
    splits = _SplitLines(spark, input_dir, strict, settings.seed)
    scored = scoring.predict(splits.test, fit_als(splits.train, settings), how="inner")
    metrics = scored.withColumn("mean", mean_rating(splits.train)).agg(
        F.count("*").alias("n_scored"),
        rmse("mean").alias("mean_rmse"),
        rmse().alias("rmse"),
    )
    return splits.report(metrics)


def als_recommend(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: AlsSettings = AlsSettings(),
    strict: bool = False,
    k: int = LIST_LENGTH,
    subset_size: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an ALS model on rating files and generate top-``k`` recommendations.

    One model produces four output tables: all users, all movies and a subset of each. The subsets
    contain the ``subset_size`` smallest ids in the files. Returns ``list_name``, ``entity_id``,
    ``pos`` (one-based), ``other_id`` and ``score``.
    """
    splits = _SplitLines(spark, input_dir, strict, settings.seed)
    model = fit_als(splits.train, settings)
    recommendations = {
        "all_users": recommend(model, USER, k),
        "all_items": recommend(model, ITEM, k),
        "user_subset": recommend(
            model, USER, k, smallest_ids(splits.ratings, USER, subset_size)
        ),
        "item_subset": recommend(
            model, ITEM, k, smallest_ids(splits.ratings, ITEM, subset_size)
        ),
    }
    version = TableStore(spark, output_dir or new_shared_path(spark, "lists")).publish(
        recommendations
    )
    labelled = (version.read(name).select(F.lit(name), "*") for name in recommendations)
    return reduce(DataFrame.union, labelled).toDF(
        "list_name", "entity_id", "pos", "other_id", "score"
    )
