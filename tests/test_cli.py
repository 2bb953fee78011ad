"""Tests that the CLI exposes every job and forwards its options."""

import pytest

from latentrec import cli
from tests.made_up_tables import VALID_EDGE_CASE_LINES


@pytest.mark.parametrize("job", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_infers_option_types_from_defaults():
    def parse(command: str) -> dict:
        return vars(cli.build_parser().parse_args(command.split()))

    assert parse("als-grid-search d --penalties 1 0.5")["penalties"] == [1.0, 0.5]
    assert parse("model-comparison d --no-als-nonnegative")["als_nonnegative"] is False
    assert parse('train-test-split d --weights {"a":1}')["weights"] == {"a": 1}


def test_streaming_job_processes_available_input_and_prints_table(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "ratings.tsv").write_text("\n".join(VALID_EDGE_CASE_LINES))
    cli.main(["stream-ratings-read", f"{tmp_path}/in", f"{tmp_path}/out"])
    assert "3.700000047683716" in capsys.readouterr().out
