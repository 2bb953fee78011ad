"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files recorded in a manifest. A minimum-cost flow determines how many
bytes each old shard transfers to each new one. Reassigning a whole file only updates the manifest.
Only files that must be split are divided into row blocks and rewritten, and no text is shuffled.
Existing files are never modified or deleted, so the old layout stays valid.
"""

import heapq
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from fractions import Fraction
from itertools import accumulate, pairwise
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latentrec.llm.documents import temp_column_name
from latentrec.llm.min_cost_flow import FlowNetwork
from latentrec.session import MAX_BROADCAST_BYTES, get_int_conf
from latentrec.sources.filesystem import Folder

ROW_OVERHEAD_BYTES = 16


def row_size(text_col: str = "text") -> Column:
    """Return a row's size: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
        + ROW_OVERHEAD_BYTES
    )


@dataclass(frozen=True)
class ShardFile:
    shard: int
    path: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class Shards:
    """A shard layout: the row schema and the data files in read order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def adopt(cls, spark: SparkSession, table_path: str) -> "Shards":
        """Create a layout with one shard per file of an unpartitioned Parquet table, in path order."""
        df = spark.read.option("recursiveFileLookup", True).parquet(table_path)
        files = [
            ShardFile(shard, *stats)
            for shard, stats in enumerate(_collect_file_stats(df))
        ]
        return cls(spark, df.schema, files)

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "Shards":
        """Load the layout from the manifest that :func:`reshard` wrote to ``directory``."""
        manifest = json.loads(Folder(spark, directory).read_text("manifest.json"))
        files = [ShardFile(*entry) for entry in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> Counter:
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot`` (the zero-based position in the shard)."""
        row_counts, first_slots = Counter(), []
        for file in self.files:
            first_slots.append(row_counts[file.shard])
            row_counts[file.shard] += file.n_rows
        rows_df = self._rows(
            self.files,
            shard=pa.array([file.shard for file in self.files], pa.int32()),
            first_slot=pa.array(first_slots, pa.int64()),
        )
        slot = F.col("first_slot") + F.col("index")
        row_with_slot = (
            F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
        )
        return rows_df.select(row_with_slot.alias("row")).select("row.*")

    def _rows(self, files: Sequence[ShardFile], **file_metadata: pa.Array) -> DataFrame:
        """Read ``files`` as ``row``, ``path`` and ``index``, joined with per-file metadata."""
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file.path)) for file in files
        ]
        rows_df = _with_row_location(
            self.spark.read.schema(self.schema).parquet(*paths)
        )
        metadata_table = pa.table(
            {
                "path": pa.array([file.path for file in files], pa.string()),
                **file_metadata,
            }
        )
        metadata_df = self.spark.createDataFrame(metadata_table)
        can_broadcast = metadata_table.nbytes <= get_int_conf(
            self.spark, MAX_BROADCAST_BYTES
        )
        return rows_df.join(
            F.broadcast(metadata_df) if can_broadcast else metadata_df, "path"
        )


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> dict[int, Counter]:
    """Return the number of bytes each old shard sends to each new shard, including itself.

    Bytes that stay in their shard have zero cost. All moves cost the same, so they are routed
    through one hub node, which keeps the network size linear in the number of shards.
    """
    if sum(capacities) < sum(sizes.values()):
        raise ValueError("the new shards cannot hold the old ones")
    network = FlowNetwork()
    retained_arcs = {}
    outgoing_arcs = {}
    incoming_arcs = {}
    for shard, size in sorted(sizes.items()):
        network.add_arc("source", ("old", shard), size)
        retained_arcs[shard] = network.add_arc(("old", shard), ("new", shard), size)
        outgoing_arcs[shard] = network.add_arc(("old", shard), "hub", size, cost=1)
    for shard, capacity in enumerate(capacities):
        incoming_arcs[shard] = network.add_arc("hub", ("new", shard), capacity)
        network.add_arc(("new", shard), "sink", capacity)
    network.solve("source", "sink")

    transfers = {
        old: Counter({old: network.flow(arc)}) for old, arc in retained_arcs.items()
    }
    receivers, demand = iter(incoming_arcs.items()), 0
    for old, arc in outgoing_arcs.items():
        surplus = network.flow(arc)
        while surplus:
            while not demand:
                new, incoming_arc = next(receivers)
                demand = network.flow(incoming_arc)
            transfers[old][new] = amount = min(surplus, demand)
            surplus = surplus - amount
            demand = demand - amount
    return {old: +amounts for old, amounts in transfers.items()}


def reshard(
    shards: Shards,
    capacities: int | Sequence[float],
    output_dir: str,
    blocks_per_shard: int = 256,
) -> Shards:
    """Redistribute rows into ``capacities`` equal shards, or in proportion to a list of capacities.

    The rewritten files and the new manifest are written to ``output_dir``. A shard may deviate from
    its target size by about one block (``1 / blocks_per_shard`` of a shard) or one row, whichever
    is larger. Every row is assigned exactly once, regardless of its id and text. Identical texts
    may go to different shards, so heavy duplication cannot cause skew. With fewer rows than
    shards, some shards stay empty.
    """
    weights = [1] * capacities if isinstance(capacities, int) else capacities
    if min(weights, default=0) < 0 or not sum(weights):
        raise ValueError("capacities must not be negative, and one must be positive")
    sizes, boundaries = shards.sizes(), list(
        accumulate(map(Fraction, weights), initial=0)
    )
    boundaries = [boundary * sizes.total() // boundaries[-1] for boundary in boundaries]
    quotas = plan_transfers(sizes, [end - start for start, end in pairwise(boundaries)])

    files, files_to_split = _assign_whole_files(shards.files, quotas)
    if files_to_split:
        block_bytes = sizes.total() / len(weights) / blocks_per_shard
        files += _rewrite_files(
            shards, files_to_split, quotas, block_bytes, f"{output_dir}/files"
        )
    manifest = {
        "schema": shards.schema.jsonValue(),
        "files": [astuple(file) for file in files],
    }
    Folder(shards.spark, output_dir).create_text("manifest.json", json.dumps(manifest))
    return replace(shards, files=files)


def _assign_whole_files(
    files: Sequence[ShardFile], quotas: dict[int, Counter]
) -> tuple[list[ShardFile], list[ShardFile]]:
    """Assign files that fit a quota to their new shards, decrementing ``quotas`` in place.

    Return the assigned files and the files that must be split.
    """
    assigned_files, files_to_split = [], []
    for file in files:
        remaining = quotas[file.shard]
        target = (
            file.shard
            if remaining[file.shard] >= file.n_bytes
            else max(remaining, key=remaining.get)
        )
        if remaining[target] >= file.n_bytes:
            remaining[target] -= file.n_bytes
            assigned_files.append(replace(file, shard=target))
        else:
            files_to_split.append(file)
    return assigned_files, files_to_split


def _rewrite_files(
    shards: Shards,
    files: Sequence[ShardFile],
    quotas: dict[int, Counter],
    block_bytes: float,
    output_dir: str,
) -> list[ShardFile]:
    """Split ``files`` across the remaining quotas and return the newly written files."""
    n_blocks = [
        min(file.n_rows, math.ceil(file.n_bytes / block_bytes)) for file in files
    ]
    file_metadata = {
        "number": pa.array(range(len(files))),
        "n_blocks": pa.array(n_blocks),
        "n_rows": pa.array([file.n_rows for file in files]),
    }
    block_expr = F.expr("int(index * n_blocks DIV n_rows)")
    # Safe to collect: at most ``blocks_per_shard`` blocks per new shard, plus one per file.
    blocks_df = (
        shards._rows(files, **file_metadata)
        .groupBy("number", block_expr)
        .agg(F.sum(row_size("row.text")))
    )
    blocks_by_shard = defaultdict(list)
    for file_index, block_index, size in blocks_df.collect():
        blocks_by_shard[files[file_index].shard].append((size, file_index, block_index))

    targets, excess = [[0] * n for n in n_blocks], {}
    for old, blocks in sorted(blocks_by_shard.items()):
        # Carry over each new shard's surplus or deficit so the next old shard compensates for it.
        load_heap = sorted(
            (excess.get(new, 0) - quota, new) for new, quota in quotas[old].items()
        )
        for size, file_index, block_index in sorted(blocks, reverse=True):
            load, new = load_heap[0]
            targets[file_index][block_index] = new
            heapq.heapreplace(load_heap, (load + size, new))
        excess |= {new: load for load, new in load_heap}

    shard_col = temp_column_name("shard")
    rows_df = shards._rows(
        files, **file_metadata, targets=pa.array(targets, pa.list_(pa.int32()))
    )
    rows_df = rows_df.select("row.*", F.get("targets", block_expr).alias(shard_col))
    rows_df.write.parquet(output_dir, partitionBy=shard_col)
    written_df = shards.spark.read.schema(shards.schema).parquet(
        output_dir, recursiveFileLookup=True
    )
    return [
        ShardFile(
            int(re.search(rf"/{shard_col}=(\d+)/", unquote(path))[1]),
            path,
            n_rows,
            n_bytes,
        )
        for path, n_rows, n_bytes in _collect_file_stats(written_df)
    ]


def _with_row_location(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    location_cols = metadata["file_path"].alias("path"), metadata["row_index"].alias(
        "index"
    )
    return df.select(F.struct("*").alias("row"), *location_cols)


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Return the path, row count and total row size of each non-empty file."""
    stats_df = (
        _with_row_location(df)
        .groupBy("path")
        .agg(F.count("*"), F.sum(row_size("row.text")))
    )
    return sorted(stats_df.collect())
