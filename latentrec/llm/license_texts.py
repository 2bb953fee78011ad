"""Texts of short licenses and notices, and digests of long licenses, by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# Maps equivalent spellings in license texts to their canonical form.
SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
    "owner": "holder",
    "https": "http",
    "&": "and",
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions"
    " and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission.",
)

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# SHA-256 digests of the normalized full texts. Regenerate them if the normalization changes.
# Where a license has two digests, the second excludes the "how to apply" appendix.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589"),
    ("Apache-2.0", "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde"),
    ("GPL-2.0", "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-3.0", "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004"),
    ("GPL-3.0", "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d"),
    ("LGPL-2.1", "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "bc8c9b3acd20fb0f96ee31abb6bbca1cf1384ddc17f02bf59632d5ce77da42b9"),
    ("MPL-2.0", "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200"),
    ("CC0-1.0", "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188"),
)

# License families as (short name, full name, published versions).
_GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_OTHER_FAMILIES = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
)

# A one-sentence notice combines one phrase from each group, followed by a license name.
_NOTICE_PHRASES = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed", "released", "distributed", "available"),
    ("under", "under the", "under the terms of the"),
)


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for every built-in text variant of each license."""
    for title in ("", "MIT License", "The MIT License (MIT)"):
        yield "MIT", title + MIT
    for title in ("", "ISC License"):
        yield "ISC", title + _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", _ISC.format(condition="")
    for n_clauses, bullet in product((2, 3), ("{}.", "*")):
        numbered = enumerate(_BSD_CLAUSES[:n_clauses], 1)
        clauses = "\n\n".join(
            f"{bullet.format(number)} {clause}" for number, clause in numbered
        )
        for title in ("", f"BSD {n_clauses}-Clause License"):
            yield f"BSD-{n_clauses}-Clause", title + _BSD.format(clauses=clauses)
    yield "Apache-2.0", APACHE_HEADER
    yield "Apache-2.0", APACHE_HEADER.split("\n\n")[0]
    yield "MPL-2.0", _MOZILLA_HEADER
    for short_name, full_name, versions in _GNU:
        for version in versions:
            header = _GNU_HEADER.format(
                name=full_name, version=version.removesuffix(".0")
            )
            yield f"{short_name}-{version}-or-later", header
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for identifier, names in _iter_license_names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for phrases in product(*_NOTICE_PHRASES, names):
            yield identifier, " ".join(phrases)


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for identifier in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause"):
        yield identifier, [identifier, f"{identifier} License"]
    for short_name, full_name, versions in (*_GNU, *_OTHER_FAMILIES):
        for version in versions:
            version_variants = dict.fromkeys((version, version.removesuffix(".0")))
            name_variants = product(
                (short_name, f"{short_name} v", full_name, f"{full_name}, version"),
                version_variants,
            )
            yield f"{short_name}-{version}", [
                " ".join(parts) for parts in name_variants
            ]
