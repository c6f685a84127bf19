"""Finding licences in documents by the digest of their canonical text.

A licence text is recognised whatever its case, punctuation, spacing, spelling or
copyright holder: all of these are normalised away before the text is hashed, and
documents meet the known licences in a hash join on the digest. A document is
looked up as a whole, with or without a title, and line by line, since most notices
are one line.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

# Spellings that licence matching treats as equal: each word on the left counts as the one on the right.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "licencing": "licensing",
    "sublicence": "sublicense",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "whilst": "while",
    "http": "https",
}

# A line that names the holder of a copyright. Sentences of a licence may start a line with the word, too.
COPYRIGHT_LINE = r"""(?mx)^[\ \t/*\#;-]*(?:
    (?i:copyright)[\ \t:,]*(?:(?i:\(c\)|by\b)|[©<\[{])
    | (?i:copyright)\b[^\n]*\b(?:19|20)[0-9]{2}\b
    | Copyright[\ \t]+(?!(?i:holders?|owners?|notices?|licen[cs]es?|laws?|statements?|interests?|disclaimers?|and|or)\b)\p{Lu}
    | ©
    | (?i:\(c\))[\ \t]*(?:[0-9]{4}|(?i:copyright)\b|(?:\p{Lu}[\p{L}.,'&-]*[\ \t]*)+$)
    | (?i:all[\ ]rights[\ ]reserved)[.\ \t]*$
)[^\n]*$"""

# A licence's own name on the first line of canonical words, with more to follow.
TITLE = (
    r"\A[ \n]*(?=[^\n]*license)(?:(?:the|a|new|revised|simplified|modified|clause|mit|expat|x11|isc|bsd|apache|gnu|lesser"
    r"|library|general|mozilla|public|software|license|version|v?[0-9]+) +)+\n(?=[ \n]*[^ \n])"
)

# Passages that name a holder, number a condition or give an address, in words without spaces.
VARYING = "|".join([
    "neitherthenameof.{1,100}?northenamesof",
    "providedby.{1,100}?asis",
    "asisand.{1,100}?disclaims",
    "innoeventshall.{1,200}?beliable",
    "[0-9](?=redistributions(?:of|in)|neitherthename)",
    "(?:51franklinst(?:reet)?fifthfloor|59templeplace(?:suite330)?|675massave)(?:boston|cambridge)ma[0-9]{5}(?:[0-9]{4})?(?:usa)?",
])

# Short notices and short licences in common use, by SPDX identifier. Longer texts are in the folder license_texts.
KNOWN_LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
]


def known_licenses() -> list[tuple[str, str]]:
    """Identifier and text of all licences known here.

    Many copies leave out what follows the terms, such as advice on applying them, so
    each text also counts without it.
    """
    known = list(KNOWN_LICENSES)
    for file in resources.files("ledgerline.llm").joinpath("license_texts").iterdir():
        text = file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        known += [(file.name.removesuffix(".txt"), t) for t in sorted({text, terms, terms + end})]
    return known


def canonical(text: Column) -> Column:
    """A licence text without what may differ between copies of one licence.

    Goes: case, copyright lines, punctuation, and the spellings in
    ``EQUIVALENT_WORDS``. What is left is words between single spaces, and the
    line breaks.
    """
    holders = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    words = F.regexp_replace(F.concat(F.lit(" "), holders, F.lit(" ")), r"[^\p{L}\p{N}\n]+|(?=\n)|(?<=\n)", " ")
    for spelling, usual in EQUIVALENT_WORDS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return words


def _digest(words: Column) -> Column:
    """The SHA-256 of canonical words, wherever their lines break and whoever the holder is."""
    joined = F.replace(F.replace(words, F.lit("\n"), F.lit("")), F.lit(" "), F.lit(""))
    return F.sha2(F.regexp_replace(joined, VARYING, ""), 256)


def _untitled(words: Column) -> Column:
    return F.regexp_replace(words, TITLE, "")


def telling_words(texts: list[str]) -> list[str]:
    """A few words such that each of the canonical ``texts`` has one of them.

    Only texts with one of these words can be a known licence, so the costly
    normalisation is left out for all others. Common words of licences come
    first, short ones last.
    """
    changed = {word for pair in EQUIVALENT_WORDS.items() for phrase in pair for word in phrase.split()}
    left = [{w for w in text.split() if w not in changed} or {""} for text in texts]
    chosen = []
    while left:
        counts = Counter(word for words in left for word in words)
        chosen.append(max(counts, key=lambda w: (len(w) > 5, counts[w], len(w), w)))
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The licences of ``documents`` (doc_id, text): doc_id, license_id, whole_text, matches.

    ``known`` has license_id and text, some thousand rows at most. ``whole_text``
    says that the document is nothing but the licence; ``matches`` counts the
    lines that are the licence. Documents without a known licence, null and empty
    ones among them, have no row.
    """
    words = canonical(F.col("text"))
    licenses = known.select("license_id", words.alias("words")).where("trim(words) != ''")
    digests = licenses.select("license_id", _digest(_untitled(F.col("words"))).alias("digest")).distinct()
    wanted = "|".join(map(re.escape, telling_words([row["words"] for row in licenses.collect()])))
    likely = documents.where(F.lower("text").rlike(wanted))
    # The whole text first, then its lines.
    parts = likely.select("doc_id", words.alias("words")).select(
        "doc_id", F.posexplode(F.concat(F.array(_untitled(F.col("words"))), F.split("words", "\n"))).alias("line", "part")
    )
    whole = F.col("line") == 0
    return (
        parts.select("doc_id", "line", _digest(F.col("part")).alias("digest"))
        .join(F.broadcast(digests), "digest")
        .groupBy("doc_id", "license_id")
        .agg(F.max(whole).alias("whole_text"), F.count(F.when(~whole, 1)).alias("matches"))
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that the stored documents carry, of those in ``known_licenses``."""
    known = spark.createDataFrame(known_licenses(), "license_id string, text string")
    return scan(read_table(spark, folder, "documents"), known)
