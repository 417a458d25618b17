"""Which licences a document states, by looking up digests of canonical texts.

Texts are brought to one form - lower case, no punctuation, no copyright lines, one spelling - and
their digests joined to those of known licences. A document is looked up as a whole, and so is each
of its paragraphs, lines and sentences. Long licences are kept as files in ``licences``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.quality_rules import let

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
FULL_TEXTS = [("MIT", PERMISSION), ("MIT", "MIT License\n" + PERMISSION), ("MIT", "The MIT License (MIT)\n" + PERMISSION),
              ("ISC", ISC), ("ISC", "ISC License\n" + ISC)]

FULL_TEXTS += [(f"BSD-{n}-Clause", title + BSD.format(one, two, three + BSD_NAMES if n == 3 else "", liable))
               for n in (2, 3) for title in ("", f"BSD {n}-Clause License\n", f"The BSD {n}-Clause License\n")
               for one, two, three in (("1. ", "2. ", "3. "), ("* ", "* ", "* ")) for liable in ("HOLDER", "HOLDERS", "OWNER")]

# The paragraph of the usual file headers that names the licence.
GNU = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as " \
      "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not " \
      "distributed with this file, You can obtain one at {}://mozilla.org/MPL/2.0/."
APACHE = 'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the ' \
         'License. You may obtain a copy of the License at'
ASF = "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE " \
      "file distributed with this work for additional information regarding copyright ownership. The ASF licenses this " \
      "file to You "
HEADERS = [(licence, GNU.format(work, kind, version)) for work in ("program", "library", "file", "software")
           for licence, kind, version in (("GPL-2.0", "General", 2), ("GPL-3.0", "General", 3),
                                          ("LGPL-3.0", "Lesser General", 3), ("AGPL-3.0", "Affero General", 3))]
HEADERS += [("MPL-2.0", MPL.format("http")), ("MPL-2.0", MPL.format("https")),
            ("Apache-2.0", "Licensed " + APACHE), ("Apache-2.0", ASF + APACHE)]

# SPDX identifiers and the names that notices give these licences.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache-2.0", "the Apache 2.0 License",
                   'the Apache License, Version 2.0 (the "License")'],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL-2.0", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL-3.0", "the GNU GPL v3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}",
           "This software is licensed under {}", "This project is licensed under {}", "SPDX-License-Identifier: {}"]
# Equivalent spellings, as they read without punctuation.
SPELLINGS = {"licenc": "licens", " version ": " ", " v2": " 2", " v3": " 3", " v4": " 4", " 1 0": " 1", " 2 0": " 2",
             " 3 0": " 3", " 4 0": " 4", "non commercial": "noncommercial", "share alike": "sharealike",
             "gnu gpl": "gnu general public license", "all rights reserved": ""}

# Words after "copyright" in running text, where a line may start with it; in a copyright line a name or year follows.
RUNNING = "^copyright (holders?|owners?|ownership|notices?|laws?|licenses?|statements?|and|or|on|in|is|to|permission|" \
          "interest|treaty|disclaimers?|patent|trademark|protection|rights?)( |$)"


def spelled(text: Column) -> Column:
    for written, form in SPELLINGS.items():
        text = F.replace(text, F.lit(written), F.lit(form))
    return F.trim(text)


def canonical_parts(text: Column) -> Column:
    """Lines and sentences in one form for all ways to write them; copyright and blank lines come out empty."""
    parts = F.split(F.lower(text), r"\n|[.!?;](?:[^\S\n]*\n|[^\S\n]+)")
    plain = F.transform(parts, lambda p: F.trim(F.regexp_replace(p, r"[\x00-/:-@\[-`{-\x7F\xA0\u2010-\u201F]+", " ")))
    return F.transform(plain, lambda p: F.when((p.startswith("copyright ") & ~p.rlike(RUNNING)) | p.startswith("©") | p.startswith("c 19") |
                                               p.startswith("c 20"), "").otherwise(spelled(p)))


def canonical(parts: Column) -> Column:
    """The whole text in one form, from its parts."""
    return spelled(F.array_join(F.array_remove(parts, ""), " "))


def paragraphs(parts: Column) -> Column:
    """Runs of several parts without an empty one between them, each in one form."""
    runs = F.filter(F.split(F.array_join(parts, "\n"), "\n\n+"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    return F.transform(runs, lambda p: spelled(F.replace(F.trim(p, F.lit("\n")), F.lit("\n"), F.lit(" "))))


def long_texts() -> list[tuple[str, str]]:
    """Licence and text of the files in ``licences``, with and without the advice after the terms."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files("cadence.llm") / "licences").iterdir()]
    end = "END OF TERMS AND CONDITIONS"
    return texts + [(licence, text[:text.index(end)] + tail) for licence, text in texts if end in text for tail in ("", end)]


def known_digests(spark: SparkSession) -> DataFrame:
    """licence and digest of every known text; a few hundred rows at most."""
    notices = [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]
    known = spark.createDataFrame(FULL_TEXTS + long_texts() + HEADERS + notices, "licence string, text string")
    return known.select("licence", F.sha2(canonical(canonical_parts(F.col("text"))), 256).alias("digest")).distinct()


def find_licences(documents: DataFrame) -> DataFrame:
    """One row per document and licence it states: doc_id, licence, n_places, whole.

    ``whole`` says that the entire document is the licence text. Null and empty texts state none.
    Documents without a doc_id are left out; rows that share one are counted together. The known
    digests are a fixed list, so they are broadcast and documents are never shuffled.
    """
    def units(parts: Column) -> Column:
        whole = F.struct(F.sha2(canonical(parts), 256).alias("digest"), F.lit(True).alias("whole"))
        pieces = F.concat(paragraphs(parts), F.array_remove(parts, ""))
        return F.concat(F.array(whole), F.transform(pieces, lambda p: F.struct(
            F.sha2(p, 256).alias("digest"), F.lit(False).alias("whole"))))

    digests = (documents.filter("doc_id is not null")
               .select("doc_id", F.inline(let(canonical_parts(F.coalesce("text", F.lit(""))), units))))
    found = digests.join(F.broadcast(known_digests(documents.sparkSession)), "digest")
    return found.groupBy("doc_id", "licence").agg(F.count("*").alias("n_places"), F.max("whole").alias("whole"))
