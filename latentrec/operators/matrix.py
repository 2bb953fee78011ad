"""Rating matrix structure: size, growth, connected components and k-core."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.operators.components import connected_components
from latentrec.operators.ordering import running_totals
from latentrec.operators.skew import lookup_join
from latentrec.schema import UNPIVOT_SIDES_EXPR, ITEM, SIDES, USER, Side, union_sides
from latentrec.scratch import materialize

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_entity_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and distinct ``n_counterparts`` per ``side`` and ``entity_id``."""
    return (
        ratings.groupBy("user_id", "movie_id")
        .count()
        .selectExpr(UNPIVOT_SIDES_EXPR, "count")
        .groupBy("side", "entity_id")
        .agg(F.sum("count").alias("n_ratings"), F.count("*").alias("n_counterparts"))
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Profile valid ratings in one row: counts, density, mean, stddev and max history lengths."""

    def side_column(side: Side, column: str) -> Column:
        return F.when(F.col("side") == side.name, F.col(column))

    matrix_stats = compute_entity_stats(ratings).agg(
        F.count(side_column(USER, "entity_id")).alias("n_users"),
        F.count(side_column(ITEM, "entity_id")).alias("n_movies"),
        F.zeroifnull(F.sum(side_column(USER, "n_counterparts"))).alias("n_pairs"),
        F.max(side_column(USER, "n_ratings")).alias("longest_user"),
        F.max(side_column(ITEM, "n_ratings")).alias("longest_item"),
    )
    moments = F.expr(
        "struct(count(*) AS n, avg(rating) AS mean, stddev_pop(rating) AS sd)"
    )
    return matrix_stats.withColumn("moments", ratings.agg(moments).scalar()).selectExpr(
        "moments.n AS n_valid",
        "n_users",
        "n_movies",
        "n_pairs",
        "try_divide(n_pairs, double(n_users) * n_movies) AS density",
        "moments.mean AS mean_rating",
        "moments.sd AS sd_rating",
        "longest_user",
        "longest_item",
    )


def period_number(seconds: int) -> Column:
    """Return ``floor(rated_at / seconds)`` using integer math, exact for any 64-bit timestamp."""
    return F.expr(f"rated_at div {seconds} - if(rated_at % {seconds} < 0, 1, 0)")


def compute_growth(ratings: DataFrame, period_seconds: int) -> DataFrame:
    """Compute cumulative counts of ratings and of distinct users, movies and pairs per period.

    Rating counts are exact; distinct counts are HyperLogLog estimates. Only one sketch per period
    and metric is shuffled; the running union is over those sketches.
    """
    keys = {
        "n_users": F.col("user_id"),
        "n_movies": F.col("movie_id"),
        "n_pairs": F.xxhash64("user_id", "movie_id"),
    }
    periods = ratings.groupBy(period_number(period_seconds).alias("period_no")).agg(
        F.count("*").alias("n_ratings"),
        *(
            F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in keys.items()
        ),
    )
    aggregations = {"n_ratings": F.sum} | dict.fromkeys(keys, F.hll_union_agg)
    estimates = {name: F.hll_sketch_estimate(name) for name in keys}
    return running_totals(periods, "period_no", aggregations).withColumns(estimates)


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user's and movie's connected component id (its smallest user id) and size.

    Each user is represented by their smallest movie id, giving a much smaller movie-only graph.
    """
    user_nodes = ratings.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    user_nodes = materialize(user_nodes, "anchors")
    edges = lookup_join(
        ratings.select("user_id", "movie_id"), {"user_id": user_nodes}, "inner"
    )
    labels = connected_components(edges.selectExpr("movie_id AS a", "node AS b"))
    labels_by_side = {
        USER: lookup_join(user_nodes, {"node": labels}, "inner").select(
            "user_id", "label"
        ),
        ITEM: labels.withColumnRenamed("node", "movie_id"),
    }
    members = union_sides(labels_by_side.get)
    components = members.groupBy("label").agg(
        F.min(F.when(F.col("side") == USER.name, F.col("entity_id"))).alias(
            "island_id"
        ),
        F.count("*").alias("n_members"),
    )
    return lookup_join(
        members, {"label": materialize(components, "islands")}, "inner"
    ).drop("label")


def filter_to_k_core(ratings: DataFrame, min_movies: int, min_users: int) -> DataFrame:
    """Filter ratings to the largest subgraph where every user and movie meets its minimum degree.

    Ids with too few distinct counterparts are pruned until none remain. Each iteration works on
    the remaining distinct pairs and removes all ids currently below their threshold.
    """
    pairs = materialize(ratings.select(USER.id, ITEM.id).distinct(), "pairs")
    min_degree = F.when(F.col("side") == USER.name, min_movies).otherwise(min_users)

    def split_by_side(ids: DataFrame) -> dict[str, DataFrame]:
        by_side = {side: ids.filter(F.col("side") == side.name) for side in SIDES}
        return {
            side.id: by_side[side].select(F.col("entity_id").alias(side.id))
            for side in SIDES
        }

    while True:
        degrees = (
            pairs.selectExpr(UNPIVOT_SIDES_EXPR).groupBy("side", "entity_id").count()
        )
        low_degree = materialize(degrees.filter(F.col("count") < min_degree), "short")
        if low_degree.isEmpty():
            return lookup_join(
                ratings, split_by_side(materialize(degrees, "core")), "left_semi"
            )
        pairs = materialize(
            lookup_join(pairs, split_by_side(low_degree), "left_anti"), "pairs"
        )
