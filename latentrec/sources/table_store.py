"""Versioned Parquet tables with atomic multi-table commits.

A commit writes new data directories, then a small manifest that references them. Readers use the
latest manifest, so an interrupted job leaves the previous version intact. Data is never overwritten
or deleted, so all earlier versions stay readable. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latentrec.session import run_in_parallel
from latentrec.sources.filesystem import Folder

_MAX_LAYERS = 8


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a store. ``notes`` holds commit metadata supplied by the writer."""

    store: "TableStore"
    number: int
    tables: dict[str, dict]
    notes: dict

    def read(self, name: str) -> DataFrame:
        return self.store.read_layers(self.tables[name])


class TableStore:
    """Stores versions of named tables in one directory. Version numbers start at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def version(self, number: int) -> Version:
        return Version(
            self,
            number,
            **json.loads(self._folder.read_text(_get_manifest_path(number))),
        )

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if the store is empty.

        Version numbers are contiguous, so an exponential search avoids listing all manifests.
        """
        latest_number, step = 0, 1
        while step:
            if self._folder.exists(_get_manifest_path(latest_number + step)):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return self.version(latest_number) if latest_number else None

    def publish(
        self, tables: Mapping[str, DataFrame], notes: dict | None = None
    ) -> Version:
        """Commit a version that consists of exactly these tables."""
        return self._commit(self.latest(), self._write(tables), notes)

    def upsert(
        self,
        changes: Mapping[str, DataFrame],
        keys: Mapping[str, Sequence[str]],
        notes: dict | None = None,
        base_version: Version | None = None,
    ) -> Version:
        """Upsert ``changes`` into ``base_version`` (default: latest) and commit a new version.

        Only the changes are written, as a delta layer, so the cost scales with their size rather
        than the table's. Keys must be non-null, with only a few rows per key. Tables with no key
        columns are appended to.
        """
        previous = self.latest()
        tables = dict((base_version or previous).tables) if previous else {}
        for name, delta_entry in self._write(changes).items():
            existing_layers = tables[name]["layers"] if name in tables else []
            entry = delta_entry | {
                "key": list(keys[name]),
                "layers": existing_layers + delta_entry["layers"],
            }
            tables[name] = self._compact(name, entry)
        return self._commit(previous, tables, notes)

    def superseded(self, retained_versions: Iterable[int]) -> list[str]:
        """List data directories not referenced by ``retained_versions`` or the latest version.

        The store's owner can delete them once no job is reading the other versions.
        """

        def get_layer_paths(numbers: Iterable[int]) -> set[str]:
            entries = (
                entry
                for number in numbers
                for entry in self.version(number).tables.values()
            )
            return {
                f"{self._folder.path}/{layer}"
                for entry in entries
                for layer in entry["layers"]
            }

        if (latest := self.latest()) is None:
            return []
        return sorted(
            get_layer_paths(range(1, latest.number))
            - get_layer_paths({*retained_versions, latest.number})
        )

    def read_layers(self, entry: dict) -> DataFrame:
        """Read each key's rows from the newest layer containing it, or all rows if unkeyed."""
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        paths = [f"{self._folder.path}/{layer}" for layer in entry["layers"]]
        key_cols = entry.get("key")
        if not key_cols or len(paths) == 1:
            return reader.parquet(*paths)
        base, *deltas = map(reader.parquet, paths)
        numbered_deltas = (
            layer.withColumn("_layer", F.lit(n)) for n, layer in enumerate(deltas)
        )
        changes = reduce(DataFrame.union, numbered_deltas)
        unchanged = base.join(changes.select(*key_cols), key_cols, "left_anti").select(
            *base.columns
        )
        if len(deltas) > 1:
            newest_first = Window.partitionBy(*key_cols).orderBy(F.desc("_layer"))
            changes = changes.withColumn("_age", F.rank().over(newest_first)).filter(
                "_age = 1"
            )
        return unchanged.union(changes.select(*base.columns))

    def _write(self, tables: Mapping[str, DataFrame]) -> dict[str, dict]:
        def write_layer(name: str) -> dict:
            layer = f"{name}/{uuid.uuid4().hex}"
            tables[name].write.parquet(f"{self._folder.path}/{layer}")
            return {"schema": tables[name].schema.jsonValue(), "layers": [layer]}

        return dict(zip(tables, run_in_parallel(self.spark, write_layer, tables)))

    def _compact(self, name: str, entry: dict) -> dict:
        """Compact the newest layers to keep reads cheap, stopping at the first much larger one."""
        layers = entry["layers"]
        if len(layers) <= _MAX_LAYERS:
            return entry
        sizes = list(map(self._folder.size, layers))
        n_retained = len(layers) - 2
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        compacted = self._write(
            {name: self.read_layers(entry | {"layers": layers[n_retained:]})}
        )
        return entry | {"layers": layers[:n_retained] + compacted[name]["layers"]}

    def _commit(
        self, previous: Version | None, tables: dict, notes: dict | None
    ) -> Version:
        version = Version(
            self, previous.number + 1 if previous else 1, tables, notes or {}
        )
        manifest = json.dumps(
            {"tables": version.tables, "notes": version.notes}, indent=1
        )
        self._folder.create_text(_get_manifest_path(version.number), manifest)
        return version


def _get_manifest_path(number: int) -> str:
    return f"_versions/{number:08d}.json"
