import struct
import zlib
from itertools import accumulate

import pytest
import zstandard
from tokenizers import Tokenizer

from latentrec.llm import queries
from latentrec.llm.token_files import Compression, TokenFiles, write_token_files
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def encode_with_eos(tokenizer_json: str, rows, eos_id: int) -> list[tuple]:
    encode = Tokenizer.from_str(tokenizer_json).encode
    return [
        (i, [*encode(text or "", add_special_tokens=False).ids, eos_id])
        for i, text in rows
    ]


@pytest.fixture(scope="module")
def short_texts(spark, tmp_path_factory, word_tokenizer):
    rows = [(n, generate_text(n, 30)) for n in range(1500)]
    output_dir = tmp_path_factory.mktemp("tokens")
    files = write_token_files(
        make_documents_df(spark, rows), str(output_dir), word_tokenizer, 2
    )
    return output_dir, files, dict(encode_with_eos(word_tokenizer, rows, 2))


def test_sample_documents_round_trip_in_order(
    spark, data_dir, given_rows, word_tokenizer
):
    encoded = encode_with_eos(word_tokenizer, sorted(given_rows), 2)
    start_offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(encoded, start_offsets)
    ]
    assert_same_rows(queries.token_file_round_trip(spark, data_dir), expected)


def test_edge_case_rows_round_trip_across_files_with_large_token_ids(
    spark, odd_docs, tmp_path, configure, byte_tokenizer
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    output_dir = str(tmp_path / "a b%20")
    files = write_token_files(
        odd_docs, output_dir, byte_tokenizer, 70_000, Compression(file_bytes=1)
    )
    actual = collect_rows(files.read(files.index(spark)).orderBy("start"))

    expected = encode_with_eos(byte_tokenizer, make_edge_case_rows(), 70_000)
    assert sorted(((i, ids) for i, _, ids in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [i for i, _, _ in actual] == sorted(
        (i for i, _ in expected), key=lambda i: (i is None, i)
    )
    assert [start for _, start, _ in actual] == [
        0,
        *accumulate(len(ids) for _, _, ids in actual[:-1]),
    ]


def test_supports_random_access_and_dictionary_improves_compression(spark, short_texts):
    _, files, expected = short_texts
    locations = {row[0]: row[3:] for row in collect_rows(files.index(spark))}
    assert next(files.frames([locations[777]])).tolist() == expected[777]

    baseline_frames = (
        zstandard.compress(struct.pack(f"<{len(ids)}H", *ids))
        for ids in expected.values()
    )
    assert sum(length for _, _, length in locations.values()) < 0.9 * sum(
        map(len, baseline_frames)
    )


def test_rejects_mismatched_compression_dictionary(spark, short_texts):
    _, files, _ = short_texts
    location = files.index(spark).select("file", "offset", "length").first()
    with pytest.raises(ValueError, match="not written with this dictionary"):
        next(TokenFiles(files.folder, files.id_type, b"another").frames([location]))


def test_ignores_orphan_files_and_refuses_to_overwrite_output(
    spark, short_texts, no_docs, word_tokenizer
):
    output_dir, _, expected = short_texts
    (output_dir / "frames" / "000000-half-written.bin").write_bytes(b"TOK")
    files = TokenFiles.open(spark, str(output_dir))

    assert dict(collect_rows(files.read(files.index(spark)).drop("start"))) == expected
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(output_dir), word_tokenizer, 2)


def test_empty_input_produces_empty_index(spark, no_docs, tmp_path, word_tokenizer):
    files = write_token_files(no_docs, str(tmp_path), word_tokenizer, 2)
    assert collect_rows(files.read(files.index(spark))) == []
