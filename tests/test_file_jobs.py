"""End-to-end tests for jobs that read rating files and produce RMSE reports or recommendations."""

from collections import defaultdict

import numpy as np
import pytest

from latentrec.operators.descent import SgdSettings
from latentrec.plans import from_files
from latentrec.sources.table_store import TableStore
from tests import brute_force as naive
from tests.compare import assert_same_rows, collect_rows
from tests.made_up_tables import BAD_LINES, make_low_rank_ratings

RATINGS = [
    naive.Rating(u, m, float(np.float32(r)), t)
    for u, m, r, t in make_low_rank_ratings()
]
RATINGS += [naive.Rating(-key, -key, 3.0, 0) for key in range(1, 20)]
TRAIN, TEST = naive.train_test_split(RATINGS)
SCORABLE_RATINGS = naive.filter_known_ids(TEST, TRAIN)
EXPECTED_COUNTS = (len(BAD_LINES), len(TRAIN), len(TEST), len(SCORABLE_RATINGS))


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("files")
    lines = ["\t".join(map(str, rating)) for rating in RATINGS] + list(BAD_LINES)
    for part in range(3):
        (input_dir / f"{part}.tsv").write_text(
            "".join(f"{line}\n" for line in lines[part::3])
        )
    return str(input_dir)


def test_sgd_holdout_rmse_matches_reference_model(spark, files):
    model = naive.train_frozen_models(TRAIN, 4, rank=5, penalty=0.05, step_size=0.02)[
        -1
    ]
    settings = SgdSettings(rank=5, passes=4, penalty=0.05, step_size=0.02)
    report_df = from_files.sgd_holdout(spark, files, settings=settings)

    assert len(SCORABLE_RATINGS) < len(TEST)
    assert_same_rows(
        report_df,
        [
            (
                *EXPECTED_COUNTS,
                naive.root_mean_square(naive.compute_residuals(TEST, model)),
            )
        ],
    )


def test_als_outperforms_mean_baseline_on_low_rank_ratings(spark, files):
    *counts, baseline_rmse, rmse = from_files.als_holdout(spark, files).first()
    assert tuple(counts) == EXPECTED_COUNTS
    assert baseline_rmse == pytest.approx(
        naive.mean_baseline_rmse(SCORABLE_RATINGS, TRAIN)
    )
    assert 0 < rmse < 0.5 * baseline_rmse


def test_all_four_recommendation_lists_use_same_model(spark, files, tmp_path):
    recs = defaultdict(lambda: defaultdict(dict))
    rows = sorted(
        collect_rows(from_files.als_recommend(spark, files, output_dir=str(tmp_path)))
    )
    for name, key, rank, rec_id, score in rows:
        recs[name][key][rec_id] = score
        assert rank == len(recs[name][key]) and 0 <= score == min(
            recs[name][key].values()
        )

    for side, opposite in naive.OPPOSITE_SIDE.items():
        side_recs, opposite_recs = recs[f"all_{side}s"], recs[f"all_{opposite}s"]
        subset_ids = sorted({getattr(rating, side) for rating in RATINGS})[:3]
        assert side_recs.keys() == {getattr(rating, side) for rating in TRAIN}
        assert recs[f"{side}_subset"] == {
            key: side_recs[key] for key in subset_ids if key in side_recs
        }
        for key, top_k in side_recs.items():
            assert len(top_k) == 10
            for rec_id, score in top_k.items():
                assert opposite_recs[rec_id].get(key) == score or score <= min(
                    opposite_recs[rec_id].values()
                )
    assert TableStore(spark, str(tmp_path)).latest().tables.keys() == recs.keys()


@pytest.mark.parametrize(
    "job", [from_files.sgd_holdout, from_files.als_holdout, from_files.als_recommend]
)
def test_strict_mode_fails_on_malformed_line(spark, files, job):
    with pytest.raises(Exception, match="rating line fails the"):
        job(spark, files, strict=True).collect()


def test_input_without_valid_lines_returns_null_rmse_and_no_recommendations(
    spark, tmp_path
):
    (tmp_path / "header.tsv").write_text("user\tmovie\trating\ttime\n")
    assert collect_rows(from_files.sgd_holdout(spark, str(tmp_path))) == [
        (1, 0, 0, 0, None)
    ]
    assert collect_rows(from_files.als_holdout(spark, str(tmp_path))) == [
        (1, 0, 0, 0, None, None)
    ]
    assert collect_rows(from_files.als_recommend(spark, str(tmp_path))) == []
