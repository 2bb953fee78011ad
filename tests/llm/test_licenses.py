import textwrap
from pathlib import Path

import pytest

from latentrec.llm import queries
from latentrec.llm.license_texts import APACHE_HEADER, MIT
from latentrec.llm.licenses import read_catalog, scan_licenses
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_license_notices_in_sample_documents(spark, data_dir, given_rows):
    expected = [
        (
            doc_id,
            sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES}),
        )
        for doc_id, text in given_rows
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        queries.declared_licenses(spark, data_dir).drop("is_license_text"), expected
    )


def test_matching_ignores_only_cosmetic_differences(spark):
    # The copyright holders are fictitious.
    header = textwrap.indent(f"Copyright 2020 Jo Example\n{APACHE_HEADER}", "# ", bool)
    cases = [
        (
            f"MIT Licence\n\n(c) 2019 Example Ltd\nAll rights reserved.\n{MIT}",
            ["MIT"],
            True,
        ),
        (
            "\r\n".join(textwrap.wrap(MIT.upper(), 12, break_long_words=False)),
            ["MIT"],
            True,
        ),
        (MIT.replace('"', "”").replace("sublicense", "sub-licence"), ["MIT"], True),
        (
            f"Copyright (c) 2019 Jo Example\n{MIT.replace(' and ', ' & ')}",
            ["MIT"],
            True,
        ),
        (f"{header.replace('http:', 'https:')}\nprint(1)\n", ["Apache-2.0"], False),
        (
            "# SPDX-License-Identifier: ISC\nx = 1\nReleased under GPL v2",
            ["GPL-2.0", "ISC"],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        (f"{MIT} The Software shall be used for good.", [], False),
        ("Not released under the MIT License.", [], False),
        ("Licensed under CC BY 4.0", ["CC-BY-4.0"], True),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    assert_same_rows(
        scan_licenses(docs_df), [(n, *case[1:]) for n, case in enumerate(cases)]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_detects_full_text_of_long_licenses(spark):
    rows, expected = [], []
    for (
        name
    ) in "Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 CC0-1.0".split():
        text = (
            SYSTEM_LICENSES / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for variant in (text, textwrap.indent(terms.upper(), "# ")):
            expected.append((len(rows), [name], True))
            rows.append((len(rows), variant))
        # The extra clause is fictitious.
        rows.append((len(rows), f"{terms}\nOnly on Sundays."))
    assert_same_rows(
        scan_licenses(make_documents_df(spark, rows)).filter("is_license_text"),
        expected,
    )


def test_reads_license_catalog_from_directory(spark, tmp_path, cramped):
    (tmp_path / "Own-1.0.txt").write_text(generate_text(8, 200).upper())
    (tmp_path / "Blank").write_text("...")
    result_df = scan_licenses(
        make_documents_df(spark, make_edge_case_rows()),
        read_catalog(spark, str(tmp_path)),
    )
    assert collect_rows(result_df.filter("size(licenses) > 0")) == [
        (8, ["Own-1.0"], True)
    ]


def test_edge_case_rows_have_no_licenses_and_plan_has_no_python_udfs(odd_docs):
    result_df = scan_licenses(odd_docs)
    plan = result_df._jdf.queryExecution().executedPlan().toString()

    assert "Python" not in plan and "Arrow" not in plan
    assert_same_rows(
        result_df, [(doc_id, [], False) for doc_id, _ in set(make_edge_case_rows())]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(scan_licenses(no_docs)) == []
