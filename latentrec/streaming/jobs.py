"""Streaming jobs for rating files, the rating feed and score requests.

Each job's output is independent of micro-batch boundaries and restarts.
The model is joined per micro-batch rather than in a stream-static join, so only the vectors a batch
needs are shuffled, and its skewed keys can be detected and split.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.metrics import prediction_error
from latentrec.operators import scoring
from latentrec.operators.descent import SgdSettings, run_sgd
from latentrec.operators.factors import prune_model_to_pairs
from latentrec.operators.histories import Histories, VectorSource
from latentrec.operators.ingest import latest_per_pair, valid_deliveries
from latentrec.operators.matrix import period_number
from latentrec.operators.skew import lookup_join
from latentrec.schema import SIDES, USER, Factors
from latentrec.scratch import materialize
from latentrec.sources.rating_files import read_load_result, parse_and_route_lines
from latentrec.streaming.runtime import (
    StreamingJob,
    deduplicate_stream,
    build_table_sink_job,
)

_DAY_SECONDS = 24 * 60 * 60


def load_ratings(lines: DataFrame, output_dir: str) -> StreamingJob:
    """Append valid lines to ``table=ratings`` and raw invalid lines to ``table=quarantine``."""
    spark = lines.sparkSession
    path = f"{output_dir}/table"
    writer = (
        parse_and_route_lines(lines).writeStream.format("parquet").partitionBy("table")
    )
    return StreamingJob(
        spark,
        output_dir,
        writer.option("path", path),
        lambda: read_load_result(spark, path).ratings,
    )


def score_requests(
    requests: DataFrame, model: Factors, output_dir: str
) -> StreamingJob:
    """Score the requests covered by the model and append those with a non-zero prediction."""

    def score_batch(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
        return scoring.transform(batch_df, prune_model_to_pairs(batch_df, model))

    schema = scoring.transform(requests, model).schema
    return build_table_sink_job(
        requests, output_dir, changes=score_batch, schema=schema
    )


def current_ratings(feed: DataFrame, output_dir: str) -> StreamingJob:
    """Upsert the latest rating per user and movie. Late events never overwrite newer ratings."""
    latest = latest_per_pair(valid_deliveries(feed), tie_breakers=("event_id",))
    return build_table_sink_job(latest, output_dir, ["user_id", "movie_id"])


def _deduplicate_valid_events(feed: DataFrame) -> DataFrame:
    return deduplicate_stream(valid_deliveries(feed), ["event_id"])


def _add_running_totals(
    batch_totals: DataFrame, target_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Left-join the existing totals to ``batch_totals`` as the ``so_far`` struct.

    Materializing the batch gives Spark its size, so its keys can filter the target table without
    shuffling it.
    """
    batch_totals = materialize(batch_totals, "added")
    matched = target_df.join(batch_totals.select(*key_cols), key_cols, "left_semi")
    return batch_totals.join(
        matched.select(*key_cols, F.struct("*").alias("so_far")), key_cols, "left"
    )


def daily_rmse(feed: DataFrame, model: Factors, output_dir: str) -> StreamingJob:
    """Maintain daily model RMSE and coverage. Late events count toward their rating date."""

    def update_totals(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
        events = materialize(batch_df, "events")
        batch_totals = (
            scoring.predict_nonzero(events, prune_model_to_pairs(events, model))
            .groupBy(period_number(_DAY_SECONDS).alias("day_no"))
            .agg(
                F.count("*").alias("n_events"),
                F.count("prediction").alias("n_scored"),
                F.zeroifnull(F.sum(F.pow(prediction_error(), 2))).alias(
                    "squared_error"
                ),
            )
        )
        sum_exprs = (
            f"{name} + zeroifnull(so_far.{name}) AS {name}"
            for name in batch_totals.columns[1:]
        )
        daily_totals = _add_running_totals(
            batch_totals, target_df, ["day_no"]
        ).selectExpr("day_no", *sum_exprs)
        return daily_totals.withColumn(
            "rmse", F.sqrt(F.try_divide("squared_error", "n_scored"))
        )

    schema = "day_no bigint, n_events bigint, n_scored bigint, squared_error double, rmse double"
    job = build_table_sink_job(
        _deduplicate_valid_events(feed), output_dir, ["day_no"], update_totals, schema
    )
    return replace(job, read=lambda: job.read().drop("squared_error"))


def cold_start_queue(feed: DataFrame, model: Factors, output_dir: str) -> StreamingJob:
    """Track ids that have ratings but no vector, to help schedule a fold-in or retraining.

    ``n_counterparts`` counts the distinct known ids that a vector could be fitted against.
    """
    key_cols = ["side", "entity_id"]
    # Expand each delivery into an event row and a row with only the id pair, so that a single
    # deduplication supports incremental counts of both distinct events and distinct counterparts.
    events_and_pairs = valid_deliveries(feed).selectExpr(
        "user_id",
        "movie_id",
        "stack(2, event_id, received_at, NULL, NULL) AS (event_id, received_at)",
    )

    def update_totals(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
        materialized_batch = materialize(batch_df, "sightings")
        pruned_model = prune_model_to_pairs(materialized_batch, model)
        known_ids = {
            s.id: pruned_model.of(s).selectExpr(s.id, f"true AS {s.name}_known")
            for s in SIDES
        }
        unpivot_expr = """stack(
            2, 'user', user_id, user_known, item_known, 'item', movie_id, item_known, user_known
        ) AS (side, entity_id, known, other_known)"""
        batch_totals = (
            lookup_join(materialized_batch, known_ids)
            .selectExpr("event_id", "received_at", unpivot_expr)
            .filter("known IS NULL")
            .groupBy(*key_cols)
            .agg(
                F.count("event_id").alias("n_events"),
                F.count_if(F.isnull("event_id") & F.col("other_known")).alias(
                    "n_counterparts"
                ),
                F.min("received_at").alias("waiting_since"),
            )
        )
        return _add_running_totals(batch_totals, target_df, key_cols).selectExpr(
            *key_cols,
            "n_events + zeroifnull(so_far.n_events) AS n_events",
            "n_counterparts + zeroifnull(so_far.n_counterparts) AS n_counterparts",
            "least(waiting_since, so_far.waiting_since) AS waiting_since",
        )

    schema = (
        "side string, entity_id bigint, n_events bigint, n_counterparts bigint,"
        " waiting_since timestamp"
    )
    deduplicated = deduplicate_stream(
        events_and_pairs, ["user_id", "movie_id", "event_id"]
    )
    return build_table_sink_job(
        deduplicated, output_dir, key_cols, update_totals, schema
    )


def online_user_vectors(
    feed: DataFrame,
    model: Factors,
    output_dir: str,
    settings: SgdSettings = SgdSettings(),
) -> StreamingJob:
    """Update user vectors with one SGD step per event, in arrival order.

    The table holds ``user_id``, ``factors`` and ``n_steps`` for updated users. Vectors start from
    the model, falling back to seeded initialization. Events for unknown movies are skipped.
    Files must arrive in ``(received_at, event_id)`` order, except for redeliveries.
    """
    sgd_settings = replace(settings, rank=model.rank, passes=1)

    def update_vectors(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
        events = materialize(batch_df, "events")
        active_users = events.select("user_id").distinct()
        model_vectors = model.users.selectExpr("user_id", "factors", "0L AS n_steps")
        versions = target_df.unionByName(model_vectors).join(
            active_users, "user_id", "left_semi"
        )
        latest_vectors = versions.groupBy("user_id").agg(
            F.max_by("factors", "n_steps").alias("factors"),
            F.max("n_steps").alias("n_steps"),
        )
        initial_vectors = materialize(latest_vectors, "vectors")
        histories = Histories(events, USER, order=["received_at", "event_id"])
        sgd_result = run_sgd(
            histories,
            sgd_settings,
            VectorSource(initial_vectors, settings.seed),
            VectorSource(model.items),
        )
        return (
            sgd_result.table()
            .join(initial_vectors.drop("factors"), "user_id", "left")
            .selectExpr(
                "user_id", "factors", "n_ratings + zeroifnull(n_steps) AS n_steps"
            )
        )

    schema = "user_id bigint, factors array<double>, n_steps bigint"
    return build_table_sink_job(
        _deduplicate_valid_events(feed), output_dir, ["user_id"], update_vectors, schema
    )
