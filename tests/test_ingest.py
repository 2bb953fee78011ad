"""Tests for parsing lines, conforming external tables, loading files and upserting ratings."""

import gzip

import pytest
from latentrec.plans import loading
from latentrec.sources.catalog import Catalog
from latentrec.sources.rating_files import read_load_result
from latentrec.sources.table_store import TableStore
from tests.compare import assert_same_rows, collect_rows
from tests.made_up_tables import BAD_LINES, VALID_EDGE_CASE_LINES


def test_loads_valid_lines_and_quarantines_invalid_lines_unchanged(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_bytes(
        "\r\n".join([*VALID_EDGE_CASE_LINES, *BAD_LINES]).encode()
    )
    (tmp_path / "in" / "b.tsv.gz").write_bytes(
        gzip.compress("\n".join(VALID_EDGE_CASE_LINES).encode())
    )
    (tmp_path / "in" / "empty.tsv").touch()

    ratings = loading.ratings_read(
        spark, f"{tmp_path}/in", output_dir=f"{tmp_path}/out"
    )

    assert_same_rows(ratings, [*VALID_EDGE_CASE_LINES.values()] * 2)
    quarantine = collect_rows(read_load_result(spark, f"{tmp_path}/out").quarantine)
    assert_same_rows([row[1:] for row in quarantine], BAD_LINES.items())
    assert all(file_name.endswith("/in/a.tsv") for file_name, *_ in quarantine)


def test_strict_load_commits_nothing_on_invalid_line(spark, tmp_path):
    (tmp_path / "ratings.tsv").write_text("1\t2\t3\t4\n1\t2\t3\n")
    with pytest.raises(Exception, match="fails the field_count check"):
        loading.ratings_read(
            spark, f"{tmp_path}/ratings.tsv", output_dir=f"{tmp_path}/out", strict=True
        )
    assert not list(tmp_path.glob("out/**/*.parquet"))


def test_strict_load_accepts_or_rejects_entire_text_files(spark, tmp_path):
    (tmp_path / "good.tsv").write_text("1\t2\t3\t4\n")
    (tmp_path / "mixed.tsv").write_text("1\t2\t3\t4\n\n")
    manifest = collect_rows(
        loading.ratings_read_strict(spark, str(tmp_path), text_files=True)
    )
    results_by_file = {path.rpartition("/")[2]: result for path, *result in manifest}
    assert results_by_file == {
        "good.tsv": [1, 0, True, 3.0],
        "mixed.tsv": [2, 1, False, None],
    }


def test_valid_and_rejected_counts_sum_to_input_count(spark, odd_dir, tmp_path):
    valid_df = loading.ratings_conform(spark, odd_dir, output_dir=str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    feed_df = Catalog(spark, odd_dir).table("rating_feed")

    assert rejected_df.columns == feed_df.columns
    assert 0 < rejected_df.count() == feed_df.count() - valid_df.count()


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_rows(
        loading.ratings_upsert(spark, odd_dir, output_dir=str(tmp_path))
    )
    assert_same_rows(
        loading.ratings_upsert(spark, odd_dir, output_dir=str(tmp_path)), first_run
    )

    pre_upsert_df = TableStore(spark, str(tmp_path)).version(1).read("ratings")
    assert {row[-1] for row in first_run} == {"kept", "updated", "inserted"}
    assert {row[-1] for row in collect_rows(pre_upsert_df)} == {"kept"}
