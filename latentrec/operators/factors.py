"""Initialize factor tables, join them to ratings and validate their vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.hashing import DEFAULT_SEED, seeded_vector
from latentrec.functions.vectors import dot, is_valid_vector, is_zero, explode_factors
from latentrec.operators.histories import history_order
from latentrec.operators.ingest import table_fingerprint
from latentrec.operators.ordering import number_rows
from latentrec.operators.skew import lookup_join, repartition_if_small
from latentrec.schema import SIDES, Factors, Side, union_sides
from latentrec.scratch import materialize
from latentrec.session import run_in_parallel, will_be_broadcast


def smallest_ids(ratings: DataFrame, side: Side, count: int) -> DataFrame:
    """Return a side's ``count`` smallest distinct ids, as a deterministic sample."""
    return ratings.select(side.id).dropna().distinct().orderBy(side.id).limit(count)


def initial_factors(
    ratings: DataFrame, side: Side, rank: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an initial vector of uniform values in [0, 1) for each id of a side."""
    ids = repartition_if_small(ratings.select(side.id).distinct(), side.id)
    return ids.withColumn("factors", seeded_vector(side, rank, seed))


def materialize_model(model: Factors) -> Factors:
    """Materialize both factor tables so they can be reused without recomputation."""
    users, items = run_in_parallel(
        model.users.sparkSession,
        lambda side: materialize(model.of(side), side.name),
        SIDES,
    )
    return Factors(users, items, model.rank)


def model_fingerprint(model: Factors) -> dict:
    """Fingerprint the model's vectors, to check whether a saved result was computed from them."""
    return table_fingerprint(
        union_sides(lambda side: model.of(side).select(side.id, "factors"))
    )


def prune_model_to_pairs(pairs: DataFrame, model: Factors) -> Factors:
    """Filter a large model to the ids in a small set of pairs, to avoid shuffling the model."""

    def prune_side(side: Side) -> DataFrame:
        ids = pairs.select(side.id).distinct()
        if will_be_broadcast(model.of(side)) or not will_be_broadcast(ids):
            return model.of(side)
        return model.of(side).join(ids, side.id, "left_semi")

    return Factors(*map(prune_side, SIDES), model.rank)


def vector_table(model: Factors, side: Side) -> DataFrame:
    return model.of(side).select(side.id, F.col("factors").alias(side.vector))


def with_vectors(pairs: DataFrame, model: Factors, how: str = "left") -> DataFrame:
    """Join ``user_vector`` and ``item_vector`` onto the pairs.

    Unknown ids get null vectors; use an ``inner`` join to drop those rows instead.
    """
    return lookup_join(
        pairs, {side.id: vector_table(model, side) for side in SIDES}, how
    )


def history_entries(ratings: DataFrame, model: Factors, side: Side) -> DataFrame:
    """Return the ratings with both vectors in ``model``, numbered within each history of a side.

    A history is returned as numbered rows rather than one array, so it has no length limit.
    """
    # Join on this side's ids last, so that row numbering can reuse that join's shuffle.
    known_ids = {
        join_side.id: model.of(join_side).select(join_side.id)
        for join_side in (side.other, side)
    }
    matched_ratings = lookup_join(ratings, known_ids, "left_semi")
    numbered = number_rows(
        matched_ratings, [side.id], history_order(side), source=ratings
    ).select(
        side.id,
        "pos",
        F.col("group_size").alias("history_len"),
        side.other.id,
        "rating",
        "rated_at",
    )
    vectors = {side.other.id: vector_table(model, side.other)}
    return lookup_join(numbered, vectors, "inner", source=ratings)


def audit_factors(vectors: DataFrame, rank: int) -> DataFrame:
    """Count a raw factor table's vectors by validation status, with norm stats for valid ones."""
    is_valid = is_valid_vector("factors", rank)
    status = (
        F.when(F.isnull("factors"), "missing")
        .when(F.size("factors") != rank, "wrong_length")
        .when(~is_valid, "not_finite")
        .when(is_zero("factors"), "zero")
        .otherwise("ok")
    )
    norm = F.when(is_valid, F.sqrt(dot("factors", "factors", rank)))
    return (
        vectors.select(status.alias("verdict"), norm.alias("norm"))
        .groupBy("verdict")
        .agg(
            F.count("*").alias("n_vectors"),
            F.avg("norm").alias("mean_norm"),
            F.max("norm").alias("max_norm"),
        )
    )


def explode_model(model: Factors) -> DataFrame:
    """Explode a model into rows of ``side``, ``entity_id``, ``k``, ``factor`` and extra columns."""
    return explode_factors(union_sides(model.of))
