import pytest

from latentrec.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, read_table
from latentrec.llm.word_encoding import read_tokenizer
from tests.compare import collect_rows
from tests.llm.made_up_texts import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def given_rows(spark, data_dir) -> list[tuple[int, str]]:
    return collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return read_tokenizer(WORD_TOKENIZER)
