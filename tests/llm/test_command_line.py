from latentrec.cli import main
from latentrec.llm.__main__ import PARSER
from latentrec.llm.sharding import Shards


def test_command_accepts_options_and_writes_output(
    spark, data_dir, given_rows, tmp_path
):
    main(
        ["balanced-shards", data_dir, "--n-shards", "3", "--output-dir", str(tmp_path)],
        PARSER,
    )
    shards = Shards.open(spark, str(tmp_path))
    assert shards.sizes().keys() == {0, 1, 2} and shards.read().count() == len(
        given_rows
    )
