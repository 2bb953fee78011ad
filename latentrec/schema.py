"""Shared schema definitions for ratings, matrix sides (user and item) and factor tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


@dataclass(frozen=True)
class Side:
    """One axis of the rating matrix. User ids and movie ids are separate namespaces."""

    name: str
    id: str

    @property
    def other(self) -> "Side":
        return ITEM if self == USER else USER

    @property
    def vector(self) -> str:
        """The name of this side's vector column after a join with the ratings."""
        return f"{self.name}_vector"


USER = Side("user", "user_id")
ITEM = Side("item", "movie_id")
SIDES = (USER, ITEM)

# Unpivots (user_id, movie_id) into one row for the user and one for the movie.
UNPIVOT_SIDES_EXPR = "stack(2, 'user', user_id, 'item', movie_id) AS (side, entity_id)"


@dataclass(frozen=True)
class Factors:
    """A factor model: ``(user_id, factors)`` and ``(movie_id, factors)``, one row per id.

    Every vector has ``rank`` finite components. A predicted rating is the dot product of the user
    and movie vectors.
    """

    users: DataFrame
    items: DataFrame
    rank: int

    def of(self, side: Side) -> DataFrame:
        return self.users if side == USER else self.items


def union_sides(build_df: Callable[[Side], DataFrame]) -> DataFrame:
    """Union per-user and per-movie DataFrames under the common key ``(side, entity_id)``."""

    def build_labelled_df(side: Side) -> DataFrame:
        df = build_df(side).withColumnRenamed(side.id, "entity_id")
        return df.select(F.lit(side.name).alias("side"), "*")

    return build_labelled_df(USER).unionByName(build_labelled_df(ITEM))
