"""Command-line interface for the text operators: one subcommand per report in ``queries``."""

from latentrec.cli import build_parser, main
from latentrec.llm import queries

JOBS = [
    queries.quality_verdicts,
    queries.declared_licenses,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
    queries.balanced_shards,
]
PARSER = build_parser(
    "Preparing text for language-model training.", JOBS, streaming_jobs=[]
)

if __name__ == "__main__":
    main(parser=PARSER)
