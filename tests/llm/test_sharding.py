import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from latentrec.llm import queries
from latentrec.llm.min_cost_flow import FlowNetwork
from latentrec.llm.sharding import Shards, plan_transfers, reshard, row_size
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def assert_contiguous_slots(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 9), min_size=16, max_size=16))
def test_min_cost_flow_finds_optimal_assignment(costs):
    network = FlowNetwork()
    arcs = [
        network.add_arc(("from", n // 4), ("to", n % 4), 1, costs[n]) for n in range(16)
    ]
    for n in range(4):
        network.add_arc("source", ("from", n), 1)
        network.add_arc(("to", n), "sink", 1)
    network.solve("source", "sink")

    min_cost = min(
        sum(costs[4 * src + dst] for src, dst in enumerate(perm))
        for perm in permutations(range(4))
    )
    assert sum(map(network.flow, arcs)) == 4
    assert sum(network.flow(arc) * cost for arc, cost in zip(arcs, costs)) == min_cost


@given(st.lists(st.integers(0, 99)), st.lists(st.integers(0, 99)))
def test_transfer_plan_moves_only_data_exceeding_capacity(sizes, capacities):
    capacities = [*capacities, max(0, sum(sizes) - sum(capacities))]
    transfers = plan_transfers(dict(enumerate(sizes)), capacities)

    assert [amounts.total() for amounts in transfers.values()] == sizes
    assert all(
        size <= capacities[dst]
        for dst, size in sum(transfers.values(), Counter()).items()
    )
    retained_size = sum(amounts[src] for src, amounts in transfers.items())
    assert retained_size == sum(map(min, sizes, capacities))


def test_balances_sample_documents_across_forty_shards(spark, data_dir, given_rows):
    sharded_rows = collect_rows(queries.balanced_shards(spark, data_dir))
    expected = [
        (i, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for i, text in given_rows
    ]
    assert_same_rows([row[:3] for row in sharded_rows], expected)
    assert_contiguous_slots(row[4:6] for row in sharded_rows)

    sizes = [
        sum(row[1] for row in sharded_rows if row[4] == shard) for shard in range(40)
    ]
    assert sum(sizes) == sum(row[1] for row in expected)
    assert 0 < min(sizes) and max(sizes) - min(sizes) <= max(row[1] for row in expected)


def test_reshard_minimizes_data_movement_and_rewrites_only_split_files(spark, tmp_path):
    rows = [(n, generate_text(n if n % 3 else 0, 20)) for n in range(3000)]
    make_documents_df(spark, rows).repartition(24).write.parquet(
        str(tmp_path / "table")
    )
    four_shards = reshard(
        Shards.adopt(spark, str(tmp_path / "table")), 4, str(tmp_path / "four")
    )
    reshard(four_shards, 5, str(tmp_path / "five"))
    five_shards = Shards.open(spark, str(tmp_path / "five"))

    old_shard_by_doc = dict(collect_rows(four_shards.read().select("doc_id", "shard")))
    resharded_rows = collect_rows(
        five_shards.read().select("doc_id", "text", "shard", "slot", row_size())
    )
    total_bytes = five_shards.sizes().total()
    assert_same_rows([row[:2] for row in resharded_rows], rows)
    assert_contiguous_slots(row[2:4] for row in resharded_rows)
    assert dict(five_shards.sizes()) == pytest.approx(
        dict.fromkeys(range(5), total_bytes / 5), rel=0.01
    )
    moved_bytes = sum(
        row[4] for row in resharded_rows if row[2] != old_shard_by_doc[row[0]]
    )
    assert moved_bytes == pytest.approx(total_bytes / 5, rel=0.01)
    reused_paths = {file.path for file in four_shards.files} & {
        file.path for file in five_shards.files
    }
    assert len(reused_paths) >= len(four_shards.files) - 8


def test_assigns_all_edge_case_rows_with_uneven_capacities(
    spark, odd_docs, tmp_path, cramped
):
    odd_docs.write.parquet(str(tmp_path / "a table%20"))
    source_shards = Shards.adopt(spark, str(tmp_path / "a table%20"))
    shards = reshard(source_shards, [1, 0, 2.5], str(tmp_path / "b c"))
    sharded_rows = collect_rows(
        shards.read().filter("row = 'mine'").select("doc_id", "text", "shard", "slot")
    )

    assert_same_rows([row[:2] for row in sharded_rows], make_edge_case_rows())
    assert_contiguous_slots(row[2:] for row in sharded_rows)
    assert {row[2] for row in sharded_rows} == {0, 2}


def test_empty_input_produces_empty_shards(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "table"))
    shards = reshard(
        Shards.adopt(spark, str(tmp_path / "table")), 3, str(tmp_path / "new")
    )
    assert collect_rows(shards.read()) == []
