"""Find known licence texts by a canonical digest.

Case, punctuation, spacing, copyright lines and equivalent spellings are normalised before
hashing, so every printing of a licence has one digest. Whole documents and single lines are
looked up by a hash join with the digests of known licences.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence notices and short licences in full, by SPDX identifier.
KNOWN_LICENSES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        """MIT License

        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "ISC": [
        "SPDX-License-Identifier: ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
        DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
}

# Lines that may stand above a licence's text, besides the title that it comes with.
_TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "All rights reserved.", "BSD 2-Clause License\nAll rights reserved."],
    "BSD-3-Clause": ["BSD 3-Clause License", "All rights reserved.", "BSD 3-Clause License\nAll rights reserved."],
}
_TERMS_END = "END OF TERMS AND CONDITIONS"

# Spellings that licence texts use for the same word, in lower case; applied in this order.
_SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
    "merchantibility": "merchantability",
    "https://": "",
    "http://": "",
}
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©]*(copyright\b(?! notice)|\(c\)|©)[^\n]*$"
# Anything between words of a line but a single space, which may stay.
_PUNCTUATION = r" ?[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*| [^\p{L}\p{N}\n]+"


def _plain_lines(text: Column) -> Column:
    """The text in lower-case words, without copyright lines or punctuation, still in lines."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    for other, spelling in _SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(spelling))
    return F.regexp_replace(plain, _PUNCTUATION, " ")


def _joined(plain_lines: Column) -> Column:
    return F.trim(F.regexp_replace(plain_lines, r" ?\n[ \n]*", " "))


def canonical(text: Column) -> Column:
    """The text as compared: lower-case words without copyright lines or punctuation."""
    return _joined(_plain_lines(text))


def whole_texts() -> dict[str, list[str]]:
    """The licences kept as files, by SPDX identifier, which their names begin with."""
    found = {}
    for file in (files("cinerank.llm") / "license_texts").iterdir():
        name = file.name.removesuffix(".txt").split("_")[0]
        found.setdefault(name, []).append(file.read_text(encoding="utf-8"))
    return found


def _printings(name: str, text: str) -> list[str]:
    """A text with and without its title, and without what follows its terms."""
    title, _, body = text.strip().partition("\n\n")
    if not body:
        return [text]
    # A first paragraph that is a sentence belongs to the licence.
    if title.rstrip().endswith((".", ":")):
        title, body = "", text
    bodies = {body, body.partition(_TERMS_END)[0], "".join(body.partition(_TERMS_END)[:2])}
    return [f"{t}\n{b}" for b in bodies for t in ("", title, *_TITLES.get(name, []))]


def known_digests(spark: SparkSession, licenses: Mapping[str, list[str]] | None = None) -> DataFrame:
    """``license`` and ``digest`` of every known text, built without any Python on executors.

    ``licenses`` defaults to the known notices and all whole texts."""
    known = [*(KNOWN_LICENSES if licenses is None else licenses).items()]
    known += whole_texts().items() if licenses is None else []
    rows = [(name, printing) for name, texts in known for text in texts for printing in _printings(name, text)]
    known = spark.createDataFrame(pa.table({"license": [r[0] for r in rows], "text": [r[1] for r in rows]}))
    plain = known.select("license", canonical(F.col("text")).alias("plain")).where("plain != ''")
    return plain.select("license", F.sha2("plain", 256).alias("digest")).distinct()


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``whole_text`` and ``n_lines`` for documents that hold a licence.

    ``whole_text`` says that the entire document is the licence; ``n_lines`` counts single lines
    that are. ``licenses`` has ``license`` and ``digest``, as from ``known_digests``. Null, empty
    and purely punctuated texts match nothing. Repeated rows of one ``doc_id`` are counted
    together; a null ``doc_id`` is reported as null. An empty table gives no rows.
    """

    def piece(whole: bool, plain: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), F.sha2(plain, 256).alias("digest"))

    def pieces(plain: Column) -> Column:
        lines = F.transform(F.split(plain, "\n"), lambda line: piece(False, F.trim(line)))
        return F.concat(F.array(piece(True, _joined(plain))), lines)

    # Each text is normalised once, for all its pieces. The join's filters stay above the
    # generator, and so don't repeat the work.
    digested = F.inline(F.flatten(F.transform(F.array(_plain_lines(F.col("text"))), pieces)))
    return (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", digested)
        .join(licenses, "digest")
        .groupBy("doc_id", "license")
        .agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
    )
