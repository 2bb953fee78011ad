"""Versioned model storage. Each version holds both factor tables and their training settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from latentrec.schema import SIDES, Factors, Side
from latentrec.sources.table_store import TableStore, Version


def get_factor_table_name(side: Side) -> str:
    return f"{side.name}_factors"


@dataclass(frozen=True)
class SavedModel:
    """A committed model. Partial writes have no version and are never visible to readers."""

    version: Version

    @property
    def number(self) -> int:
        return self.version.number

    @property
    def notes(self) -> dict:
        return self.version.notes

    def factors(self) -> Factors:
        users, items = (
            self.version.read(get_factor_table_name(side)) for side in SIDES
        )
        return Factors(users, items, self.notes["rank"])


class ModelStore:
    """Stores the versions of a model in one directory and tracks which one is live."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.tables = TableStore(spark, path)

    def save(self, model: Factors, notes: dict | None = None) -> SavedModel:
        """Write a new version. See :meth:`served` for when it takes effect."""
        tables = {get_factor_table_name(side): model.of(side) for side in SIDES}
        return SavedModel(
            self.tables.publish(tables, (notes or {}) | {"rank": model.rank})
        )

    def upsert(
        self,
        base_model: SavedModel,
        updates: Factors,
        notes: dict | None = None,
        key_tables: dict | None = None,
    ) -> SavedModel:
        """Write a new version by upserting vectors and metadata into ``base_model``.

        ``key_tables`` are tables of keys, such as event ids, to upsert in the same commit.
        """
        changes = {get_factor_table_name(side): updates.of(side) for side in SIDES} | (
            key_tables or {}
        )
        keys = {get_factor_table_name(side): [side.id] for side in SIDES}
        keys |= {
            name: key_table.columns for name, key_table in (key_tables or {}).items()
        }
        notes = base_model.notes | (notes or {})
        return SavedModel(self.tables.upsert(changes, keys, notes, base_model.version))

    def version(self, number: int) -> SavedModel:
        return SavedModel(self.tables.version(number))

    def latest(self, expected_settings: dict | None = None) -> SavedModel | None:
        """Return the latest version, or ``None`` if there is none.

        A mismatch with ``expected_settings`` raises ``ValueError``, since the directory belongs to
        another job. If only ``ratings`` differs, the model is treated as stale and ``None`` is
        returned.
        """
        version = self.tables.latest()
        if version is None:
            return None
        expected = expected_settings or {}
        mismatched_keys = {
            name for name in expected if version.notes.get(name) != expected[name]
        }
        if mismatched_keys - {"ratings"}:
            raise ValueError(
                f"{self.path} holds a model for {version.notes}, not {expected_settings}"
            )
        return None if mismatched_keys else SavedModel(version)

    def promote(self, saved_model: SavedModel) -> None:
        """Promote a version to live, switching both factor tables atomically."""
        self._promotions().publish({}, {"live": saved_model.number})

    def live(self) -> SavedModel | None:
        promotion = self._promotions().latest()
        return self.version(promotion.notes["live"]) if promotion else None

    def served(self) -> SavedModel | None:
        """Return the live version, falling back to the latest one not marked ``unfinished``."""
        if live_model := self.live():
            return live_model
        candidate = self.latest()
        while candidate and candidate.notes.get("unfinished"):
            candidate = (
                self.version(candidate.number - 1) if candidate.number > 1 else None
            )
        return candidate

    def _promotions(self) -> TableStore:
        return TableStore(self.tables.spark, f"{self.path}/_promotions")
