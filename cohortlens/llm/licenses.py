"""Recognise licences by the sentences they are made of.

A text is cut into sentences, each is normalised, which also evens out holders
and program names, and looked up among known
licence sentences, and the identifiers found, in their order, are matched
against rules.  A rule is a sequence of identifiers.  At each place the first
rule that fits wins, so a three-clause licence isn't also taken for the
two-clause one.  A sentence that speaks of licensing but isn't known is
``Unknown``: it interrupts a sequence and is counted for review.

Only built-in expressions over one row are used: no shuffle, no user functions.
Null and empty texts have no licences; repeated rows get equal results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import let, read_documents

#: How notices name a licence, and its SPDX identifier.  The identifier itself is understood too.
NAMES = {
    "MIT License": "MIT", "Apache License, Version 2.0": "Apache-2.0", "Apache License 2.0": "Apache-2.0",
    "BSD License": "BSD", "BSD 2-Clause License": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause", "ISC License": "ISC",
    "GNU General Public License, version 2": "GPL-2.0-only", "GNU General Public License, version 3": "GPL-3.0-only",
    "GNU General Public License v2.0": "GPL-2.0-only", "GNU General Public License v3.0": "GPL-3.0-only",
    "GPLv2": "GPL-2.0-only", "GPLv3": "GPL-3.0-only", "GPL-2.0-or-later": "GPL-2.0-or-later", "GPL-3.0-or-later": "GPL-3.0-or-later",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1-only", "GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "GNU Affero General Public License, version 3": "AGPL-3.0-only", "Mozilla Public License, v. 2.0": "MPL-2.0",
    "Mozilla Public License, version 2.0": "MPL-2.0", "Unlicense": "Unlicense", "CC0 1.0": "CC0-1.0",
    "CC BY 4.0": "CC-BY-4.0", "CC BY-SA 4.0": "CC-BY-SA-4.0", "CC BY-NC 4.0": "CC-BY-NC-4.0", "CC BY-ND 4.0": "CC-BY-ND-4.0",
    "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
    "Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    "Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
    "Boost Software License, Version 1.0": "BSL-1.0", "zlib License": "Zlib", "Eclipse Public License v1.0": "EPL-1.0",
    "Eclipse Public License 2.0": "EPL-2.0", "Eclipse Public License v2.0": "EPL-2.0", "Eclipse Public License, version 2.0": "EPL-2.0",
    "GPL-2.0": "GPL-2.0-only", "GPL-3.0": "GPL-3.0-only", "LGPL-2.0": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3.0": "LGPL-3.0-only", "AGPL-3.0": "AGPL-3.0-only",
    "GPL-2.0+": "GPL-2.0-or-later", "GPL-3.0+": "GPL-3.0-or-later", "LGPL-2.0+": "LGPL-2.0-or-later", "LGPL-2.1+": "LGPL-2.1-or-later", "LGPL-3.0+": "LGPL-3.0-or-later",
} | {x: x for x in (
    "0BSD AFL-3.0 AGPL-3.0-or-later Apache-1.1 Artistic-1.0 Artistic-2.0 BSD-3-Clause-Clear BSD-4-Clause BlueOak-1.0.0 CC-BY-3.0 CC-BY-SA-3.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 "
    "CPL-1.0 ECL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only GPL-1.0-or-later HPND IPL-1.0 LGPL-2.0-or-later LGPL-2.1-or-later LGPL-3.0-or-later "
    "LPPL-1.3c MIT-0 MPL-1.1 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1 OSL-3.0 OpenSSL PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 Ruby UPL-1.0 Unicode-3.0 Vim W3C WTFPL X11 ZPL-2.1").split()}

#: Sentences of licence texts and file headers.
SENTENCES = {
    "MitGrant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "MitNotice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "MitWarranty": 'The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.',
    "MitLiability": "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.",
    "BsdGrant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BsdSource": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "BsdBinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "BsdEndorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "BsdWarranty": 'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.',
    "BsdLiability": "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.",
    "IscGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "ApacheGrant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "ApacheCopy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "ApacheWarranty": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "ApacheDetails": "See the License for the specific language governing permissions and limitations under the License.",
    "Gpl2Grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "Gpl3Grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GplWarranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "GplDetails": "See the GNU General Public License for more details.",
    "GplCopy": "You should have received a copy of the GNU General Public License along with this program.",
    "GplSee": "If not, see <http://www.gnu.org/licenses/>.",
    "BsdAdvert": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "IscWarranty": 'The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness.',
    "IscLiability": "In no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of this software.",
    "ZeroBsdGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "ZlibWarranty": "This software is provided 'as-is', without any express or implied warranty.",
    "ZlibGrant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "BoostGrant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "UnlicenseGrant": "This is free and unencumbered software released into the public domain.",
    "MplGrant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: Other wordings of known sentences.
VARIANTS = {
    "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.": "BsdEndorse",
    "See the License for the specific language governing permissions and limitations.": "ApacheDetails",
}
_GNU = "This program is free software; you can redistribute it and/or modify it under the terms of"
_FSF = "as published by the Free Software Foundation"
#: The headers of the GNU licences name the licence and its version in one sentence.
for _kind, _spdx, _versions in (("General", "GPL", "2 3"), ("Lesser General", "LGPL", "2.1 3"), ("Library General", "LGPL", "2"), ("Affero General", "AGPL", "3")):
    VARIANTS[f"See the GNU {_kind} Public License for more details."] = "GplDetails"
    for _v in _versions.split():
        _name, _id = f"the GNU {_kind} Public License", f"{_spdx}-{_v if '.' in _v else _v + '.0'}"
        VARIANTS |= {f"{_GNU} {x}": f"{_id}-only" for x in (
            f"{_name} version {_v} {_FSF}", f"{_name} version {_v} only {_FSF}", f"{_name} {_FSF} version {_v}", f"{_name} {_FSF} version {_v} of the License",
            f"{_name} {_FSF} either version {_v} of the License", f"{_name} version {_v}")}
        VARIANTS |= {f"{_GNU} {x} any later version": {"GPL-2.0": "Gpl2Grant", "GPL-3.0": "Gpl3Grant"}.get(_id, f"{_id}-or-later") for x in (
            f"{_name} {_FSF} {either}version {_v}{of} or{option}" for either in ("either ", "") for of in (" of the License", "") for option in (" at your option", ""))}

#: Licences as sequences of sentences; earlier rules go first.  A notice that names a licence is a rule of its own.
RULES = {
    "MitGrant MitNotice MitWarranty MitLiability": "MIT",
    "MitGrant MitNotice": "MIT",
    "BsdGrant BsdSource BsdBinary BsdAdvert BsdEndorse BsdWarranty BsdLiability": "BSD-4-Clause",
    "BsdGrant BsdSource BsdBinary BsdEndorse BsdWarranty BsdLiability": "BSD-3-Clause",
    "BsdGrant BsdSource BsdBinary BsdWarranty BsdLiability": "BSD-2-Clause",
    "IscGrant": "ISC",
    "ApacheGrant ApacheCopy ApacheWarranty ApacheDetails": "Apache-2.0",
    "ApacheGrant": "Apache-2.0",
    "Gpl2Grant GplWarranty GplDetails": "GPL-2.0-or-later",
    "Gpl3Grant GplWarranty GplDetails": "GPL-3.0-or-later",
    "Gpl2Grant": "GPL-2.0-or-later",
    "Gpl3Grant": "GPL-3.0-or-later",
    "MplGrant": "MPL-2.0",
    "ZeroBsdGrant": "0BSD",
    "ZlibGrant": "Zlib",
    "BoostGrant": "BSL-1.0",
    "UnlicenseGrant": "Unlicense",
}

UNKNOWN = "Unknown"
#: Every known sentence holds one of these; other sentences are passed over.
SIGNAL = r"(?i)licen[sc]|copyright|warrant|permi(?:ssion|tted)|redistribut|liab|advertising materials|unencumbered"
#: Marks of comments at the start of a line.
COMMENT = r"(?m)^[^\S\n]*+(?:#++|//++|/?\*++/?|;++|%++|--++)(?=\s|$)"
#: Sentences end at a full stop, an empty line, a list mark, the end of an SPDX tag, or a line break before words that open a notice.
BREAK = (r"(?<=[.!?])\s++(?![0-9])|(?<=(?i:spdx-license-identifier:)[^\n]{1,60})\n|\n\s*+(?:[0-9]{1,2}[.)]|\([0-9a-z]\)|[*-])\s|\n[^\S\n]*+\n\s*+"
         r"|\n(?=[^\S\n]*+(?i:(?:licensed|released) under|permission (?:is|to)|redistributions? (?:of|in|and)|copyright (?:\(c\)|©|[0-9])"
         r"|spdx-|(?:this|the) \w+ is|in no event|neither the|you may obtain|unless required)\b)")
#: What is replaced, in this order, in a lower-case sentence before it is looked up.
NORMAL = (
    ("licence", "license"),
    (r"(?<=[0-9])\+", " or later"),
    ("https://", "http://"),
    (r"[^a-z0-9.]+", " "),
    (r"\.(?![0-9])", ""),
    (r"^.*\b(?:licensed|released|distributed|available|published) under |^.*spdx license identifier ", "under "),
    (r"^under (?:the )?(?:terms of )?(?:the |a )?", "under "),
    (r" which (?:is available at|accompanies this) .*$", ""),
    # Parts that vary: holders, who may hold a full stop that ends the sentence before, and what the program is called.
    (r"^.*\bnor the names? of (?:(?:its|the|their|any|other) )*contributors ", "nor the names of its contributors "),
    (r"^.* as is and any express(?:ed)? or implied warranties", "as is and any express or implied warranties"),
    (r"^.* disclaims? all warranties with regard to ", "disclaims all warranties with regard to "),
    (r"^.* be liable for any ", "be liable for any "),
    (r"^.* is free software you can ", "this program is free software you can "),
    (r"^.* is distributed in the hope that ", "this program is distributed in the hope that "),
    (r"^ ?you should have received a copy of the gnu .*$", "you should have received a copy of the gnu license"),
    (r"^ ?all advertising materials mentioning features .*$", "all advertising materials"),
    (" including the next paragraph ", " "), ("non infringement", "noninfringement"), ("and or distribute", "and distribute"),
)


def _key(sentence: str) -> str:
    """The normal form of a known sentence, as :func:`_normalise` gives it for a column."""
    sentence = sentence.lower()
    for pattern, new in NORMAL:
        sentence = re.sub(pattern, new, sentence)
    return sentence.strip()


def _normalise(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, new in NORMAL:
        sentence = F.regexp_replace(sentence, pattern, new)
    return F.trim(sentence)


def _lookup(entries: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for entry in entries.items() for x in entry])


def sentence_ids(text: Column) -> Column:
    """Identifiers of a text's licence sentences, in their order."""
    known = {_key(s): i for s, i in VARIANTS.items()} | {_key(s): i for i, s in SENTENCES.items()}
    known |= {_key(f"licensed under {name}"): spdx for x, spdx in NAMES.items() for name in (x, spdx)}
    parts = F.filter(F.split(F.regexp_replace(text, COMMENT, ""), BREAK), lambda s: s.rlike(SIGNAL))
    named = F.filter(F.transform(parts, _normalise), lambda s: ~s.rlike("^(?:c )?copyright (?:c )?[0-9]"))
    found = F.transform(named, lambda s: F.coalesce(F.try_element_at(_lookup(known), s), F.lit(UNKNOWN)))
    return F.when(text.rlike(SIGNAL), found).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column) -> Column:
    """Licences whose rules fit, in the order of the text, each named once."""
    rules = RULES | {x: x for x in sorted({*NAMES.values(), *(i for i in VARIANTS.values() if "-" in i)})}
    pattern = "(?<![^ ])(?:" + "|".join(re.escape(x).replace(r"\ ", " ") for x in rules) + ")(?![^ ])"
    found = F.regexp_extract_all(F.array_join(ids, " "), F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(found, lambda x: F.element_at(_lookup(rules), x)))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences, n_unknown) for every row of (doc_id, text)."""
    found = let(sentence_ids(F.coalesce("text", F.lit(""))), lambda ids: F.struct(
        match_rules(ids).alias("licenses"), ids.alias("sentences"),
        F.size(F.filter(ids, lambda i: i == UNKNOWN)).cast("long").alias("n_unknown")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document, with the sentences that show them."""
    return scan(read_documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", F.array_join("licenses", ",").alias("licenses"), F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("sentences", ",").alias("sentences"), "n_unknown")
