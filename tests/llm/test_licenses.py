"""Licence scans on licence texts, notices and odd rows."""

from __future__ import annotations

import os
import re

from cohortlens.llm import licenses
from cohortlens.llm.licenses import SENTENCES

S = SENTENCES


def _bsd(*middle: str) -> str:
    """A BSD licence as a comment in source code, wrapped over lines."""
    parts = [S["BsdGrant"], *[f"{i}. {S[m]}" for i, m in enumerate(("BsdSource", "BsdBinary", *middle), 1)], S["BsdWarranty"] + " " + S["BsdLiability"]]
    wrapped = "\n\n".join(re.sub(r"(.{50,60}) ", r"\1\n", p) for p in parts)
    return "".join(f" * {line}\n" for line in ("Copyright (c) 2020 A. Writer\n\n" + wrapped).split("\n"))


def _gnu(program: str, kind: str, version: str) -> str:
    """The header that the GNU licences ask for."""
    return (f"This {program} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {kind} Public\nLicense as published by the Free Software Foundation{version}.\n\n"
            f"This {program} is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU\n"
            f"{kind} Public License for more details.\n\nYou should have received a copy of the GNU {kind} Public\nLicense along with this {program}.  If not, see <https://www.gnu.org/licenses/>.\n")


CASES = [
    (None, [], 0), ("", [], 0), ("plain words. And more", [], 0),
    ("some text\nReleased under the MIT License.", ["MIT"], 0),
    ("some text.\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"], 0),
    ("no full stop\nLicensed under CC BY-NC 4.0.\nReleased under the MIT Licence.", ["CC-BY-NC-4.0", "MIT"], 0),
    ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"], 0),
    (_bsd(), ["BSD-2-Clause"], 0), (_bsd("BsdEndorse"), ["BSD-3-Clause"], 0),
    (" ".join(S[x] for x in ("Gpl3Grant", "GplWarranty", "GplDetails")), ["GPL-3.0-or-later"], 0),
    (S["ApacheGrant"] + "\n" + S["ApacheCopy"] + "\n\n" + S["ApacheWarranty"], ["Apache-2.0"], 0),
    (_bsd("BsdEndorse").replace("the copyright\n * holder nor", "Google Inc. nor").replace("the copyright holder nor", "Google Inc. nor"), ["BSD-3-Clause"], 0),
    (_bsd("BsdEndorse").replace("copyright holder or contributors", "COPYRIGHT OWNER OR CONTRIBUTORS"), ["BSD-3-Clause"], 0),
    (_bsd("BsdAdvert", "BsdEndorse"), ["BSD-4-Clause"], 0),
    (_gnu("library", "Lesser General", "; either\nversion 2.1 of the License, or (at your option) any later version"), ["LGPL-2.1-or-later"], 0),
    (_gnu("program", "Affero General", ", either version 3 of the\nLicense, or (at your option) any later version"), ["AGPL-3.0-or-later"], 0),
    (_gnu("program", "General", "; version 2 of the License"), ["GPL-2.0-only"], 0),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later\nx = 1", ["LGPL-2.1-or-later"], 0), ("// SPDX-License-Identifier: EPL-2.0\n", ["EPL-2.0"], 0),
    ("// SPDX-License-Identifier: GPL-2.0+\n", ["GPL-2.0-or-later"], 0),
    ("Licensed under terms that nobody knows.", [], 1),
    ("Mit Apache-2.0 MIT BsdGrant", [], 0),
    ("x " * 200_000 + "\n" * 100_000 + "Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], 0),
]


def test_known_sentences_hold_a_signal():
    assert all(re.search(licenses.SIGNAL, s) for s in S.values())


def test_scan_finds_each_licence(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, (t, _, _) in enumerate(CASES)] + [(3, CASES[3][0], "x")], "doc_id long, text string, licenses string")
    got = licenses.scan(rows).collect()
    assert len(got) == len(CASES) + 1
    for r in got:
        assert (r["licenses"], r["n_unknown"]) == CASES[r["doc_id"]][1:], (CASES[r["doc_id"]][0] or "")[:80]
    assert licenses.scan(rows.limit(0)).count() == 0


def test_every_notice_in_a_table_is_recognised(spark, small_dir):
    text = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    for r in licenses.document_licenses(spark, small_dir).collect():
        assert (r["n_licenses"] > 0) == bool(re.search(r"(?i)licensed under|released under", text[r["doc_id"]]))
