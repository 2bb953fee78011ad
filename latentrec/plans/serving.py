"""Serving jobs that score requests and generate recommendations from the stored model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators import scoring
from latentrec.operators.descent import SgdSettings
from latentrec.operators.factors import model_fingerprint, with_vectors
from latentrec.operators.recommend import (
    LIST_LENGTH,
    explain,
    most_similar,
    recommend,
    recommend_approximately,
)
from latentrec.operators.segments import cluster_vectors
from latentrec.operators.sgd import single_pass
from latentrec.schema import ITEM, USER
from latentrec.scratch import materialize, new_shared_path
from latentrec.sources.catalog import Catalog
from latentrec.sources.table_store import TableStore


def lookup_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the stored user and movie vectors onto the requests as ranking features.

    Returns the requests with ``user_vector`` and ``item_vector``, which are null for unknown ids.
    """
    catalog = Catalog(spark, data_dir)
    return with_vectors(catalog.table("score_requests"), catalog.model())


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request and flag whether its user and movie are in the stored model.

    Returns the requests with ``user_known``, ``movie_known`` and ``prediction``, which is 0 unless
    both are known.
    """
    catalog = Catalog(spark, data_dir)
    return scoring.score_pairs(catalog.table("score_requests"), catalog.model())


def sgd_transform(
    spark: SparkSession, data_dir: str, *, table: str = "score_requests"
) -> DataFrame:
    """Score a table of user-movie pairs, dropping rows with an unknown id or a zero score.

    Returns the remaining rows with all input columns and ``prediction``.
    """
    catalog = Catalog(spark, data_dir)
    return scoring.transform(catalog.as_written(table), catalog.model())


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, falling back to mean ratings when the model has no prediction.

    Returns the request, user and movie ids, the ``prediction`` and its source in ``basis``.
    """
    catalog = Catalog(spark, data_dir)
    requests = catalog.table("score_requests").select(
        "request_id", "user_id", "movie_id"
    )
    return scoring.predict_with_fallback(requests, catalog.model(), catalog.ratings())


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's candidate movies by the stored model's score.

    Returns each distinct, known candidate with its ``score`` and its ``pos`` in the request.
    """
    catalog = Catalog(spark, data_dir)
    return scoring.rerank(catalog.table("score_requests"), catalog.model())


def recommend_all_users(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``k`` movies for every user, including movies they have already rated.

    Returns ``user_id``, 1-based ``pos``, ``movie_id`` and ``score``. Ties go to the smaller id.
    """
    return recommend(Catalog(spark, data_dir).model(), USER, k)


def recommend_all_items(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``k`` users for every movie.

    Returns ``movie_id``, 1-based ``pos``, ``user_id`` and ``score``. Ties go to the smaller id.
    """
    return recommend(Catalog(spark, data_dir).model(), ITEM, k)


def recommend_user_subset(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``k`` movies for each user in a campaign's ``target_users`` table.

    Returns the rows of ``recommend_all_users`` for those users.
    """
    catalog = Catalog(spark, data_dir)
    return recommend(catalog.model(), USER, k, only=catalog.table("target_users"))


def recommend_item_subset(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``k`` users for each movie in a campaign's ``target_movies`` table.

    Returns the rows of ``recommend_all_items`` for those movies.
    """
    catalog = Catalog(spark, data_dir)
    return recommend(catalog.model(), ITEM, k, only=catalog.table("target_movies"))


def recommend_unseen(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top ``k`` movies for every user, excluding movies they have already rated.

    Returns ``user_id``, 1-based ``pos``, ``movie_id`` and ``score``. A user gets fewer than ``k``
    rows only if too few unrated movies remain.
    """
    catalog = Catalog(spark, data_dir)
    return recommend(catalog.model(), USER, k, exclude=catalog.ratings())


def explain_top_pick(
    spark: SparkSession, data_dir: str, *, liked_from: float = 4.0
) -> DataFrame:
    """Explain each user's top unrated recommendation with the most similar movie they liked.

    A movie is liked if rated at least ``liked_from``. Returns ``user_id``, ``movie_id``, ``score``,
    and the liked movie ``because_of`` with its ``similarity``.
    """
    catalog = Catalog(spark, data_dir)
    model = catalog.model()
    ratings = catalog.ratings()
    top_recs = recommend(model, USER, 1, exclude=ratings).drop("pos")
    return explain(top_recs, ratings.filter(F.col("rating") >= liked_from), model)


def approx_recommend_all_users(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH, depth: float = 2.0
) -> DataFrame:
    """Recommend the approximate top ``k`` movies per user without searching the full catalogue.

    Returns the columns of ``recommend_all_users``, with exact scores. Movies are partitioned into
    blocks; the number searched per user grows by ``depth`` each time the block count doubles.
    """
    return recommend_approximately(Catalog(spark, data_dir).model(), USER, depth, k)


def recommendations_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    settings: SgdSettings = SgdSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert recommendations for the users whose vectors are updated by new ratings.

    Each refresh starts from a base version of the stored model's recommendations, which is
    published first unless an earlier run did so for the same model and ``k``. Only the penalty and
    step size in ``settings`` are used. Returns the full published table, with ``refreshed``
    flagging the upserted rows.
    """
    catalog = Catalog(spark, data_dir)
    model = catalog.model()
    store = TableStore(spark, output_dir or new_shared_path(spark, "lists"))
    base = store.latest()
    build_params = {"model": model_fingerprint(model), "k": k}
    if base is None or base.notes.get("recipe") != build_params:
        base_recs = recommend(model, USER, k).withColumn("refreshed", F.lit(False))
        base = store.publish({"lists": base_recs}, {"recipe": build_params})
    base = store.version(base.notes.get("refresh_of_version", base.number))
    events = materialize(catalog.events(), "events")
    updated = materialize(single_pass(events, model, USER, settings), "moved")
    recs = recommend(replace(model, users=updated), USER, k).withColumn(
        "refreshed", F.lit(True)
    )
    metadata = base.notes | {"refresh_of_version": base.number}
    return store.upsert({"lists": recs}, {"lists": ["user_id"]}, metadata, base).read(
        "lists"
    )


def similar_items(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity.

    Returns ``movie_id``, 1-based ``pos``, ``other_id`` and ``similarity``.
    """
    model = Catalog(spark, data_dir).model()
    return most_similar(model.items, ITEM, model.rank, k)


def approx_similar_users(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH, depth: float = 2.0
) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours without an all-pairs comparison.

    Returns ``user_id``, 1-based ``pos``, ``other_id`` and the exact cosine ``similarity``. Users
    are partitioned into blocks; the number searched per user grows by ``depth`` each time the
    block count doubles.
    """
    model = Catalog(spark, data_dir).model()
    return most_similar(model.users, USER, model.rank, k, depth)


def user_segments(
    spark: SparkSession, data_dir: str, *, n_segments: int = 16
) -> DataFrame:
    """Cluster users into segments by their factor vectors.

    Returns ``user_id``, ``segment_no`` and the ``sq_distance`` to the segment's centroid.
    """
    model = Catalog(spark, data_dir).model()
    return cluster_vectors(model.users, USER, model.rank, n_segments)
