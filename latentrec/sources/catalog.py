"""Catalog of the rating service's tables, each stored as ``NAME.parquet`` in one directory.

The stored model defaults to the ``user_factors`` and ``item_factors`` tables. Once a training job
writes to the ``model`` subdirectory, the version served from there is used instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latentrec.functions.vectors import is_valid_vector
from latentrec.operators.ingest import is_valid_rating, deduplicate_valid_events
from latentrec.schema import Factors
from latentrec.sources.model_store import ModelStore

STORED_RANK = 15

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "rating_feed": (
        "event_id bigint, received_at timestamp, movie_id bigint, user_id bigint,"
        " rated_at bigint, rating float, review string"
    ),
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp,"
        " surface string, payload string"
    ),
    "user_factors": "user_id bigint, factors array<double>",
    "item_factors": "movie_id bigint, factors array<double>",
    "target_users": "user_id bigint, campaign string",
    "target_movies": "movie_id bigint, campaign string",
}


@dataclass(frozen=True)
class Catalog:
    """Reads the tables in ``folder``, either raw or with the cleaning shared by all jobs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for schema validation jobs."""
        return self.spark.read.parquet(self.path(name))

    def ratings(self) -> DataFrame:
        """Return the valid rows of the rating history, including duplicates."""
        return self.table("ratings").filter(is_valid_rating())

    def events(self) -> DataFrame:
        """Return the valid ratings from the feed, deduplicated by event."""
        return deduplicate_valid_events(self.table("rating_feed"))

    def unchecked_model(self) -> Factors:
        """Return the unvalidated stored model, including null, malformed and diverged vectors."""
        served_model = ModelStore(self.spark, f"{self.folder}/model").served()
        if served_model is not None:
            return served_model.factors()
        return Factors(
            self.table("user_factors"), self.table("item_factors"), STORED_RANK
        )

    def model(self) -> Factors:
        """Return the stored model with invalid vectors filtered out."""
        raw_model = self.unchecked_model()
        is_valid = is_valid_vector("factors", raw_model.rank)
        return Factors(
            raw_model.users.filter(is_valid),
            raw_model.items.filter(is_valid),
            raw_model.rank,
        )
