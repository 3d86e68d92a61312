"""Finding licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence texts and the short notices that name a licence, with SPDX identifiers.
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]

# Lines that usually stand above a licence text.
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
          "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"]}

# Digests of the canonical form of longer licence texts, with SPDX identifiers.  A text has
# several: with and without its title or appendix, and with either spelling of its addresses.
DIGESTS_FILE = Path(__file__).with_name("licences.tsv")

# Spellings that count as the same word in licence texts.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorised": "authorized",
    "cancelled": "canceled", "favour": "favor", "fulfil": "fulfill", "licence": "license",
    "licenced": "licensed", "organisation": "organization",
    "per cent": "percent", "programme": "program", "realise": "realize", "recognise": "recognize",
    "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}


COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}©\n]*(copyright\b(?!,? (?:notice|holder|owner|law|licen|statement|and|or|on|in|interest|"
                  r"disclaimer|treaty|permission|to|of|is|for|the|that|which|under|if)|\W*$)|\(c\)|©)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower-case words of ``text``, one space between them, without copyright lines.

    A copyright line starts with "Copyright" or a copyright sign.  A line that starts with
    "copyright holders" or the like is part of a sentence and stays, so it doesn't matter where a
    text is wrapped.  Punctuation parts words, and equivalent spellings become the same.
    """
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, same in EQUIVALENT_SPELLINGS.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {same} "))
    return F.trim(out)


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """``digest, licence`` of (identifier, text) pairs and of the texts in ``DIGESTS_FILE``.

    Texts of several lines are known with and without their ``TITLES``.
    """
    titled = [(name, f"{title}\n\n{text}") for name, text in known if "\n" in text
              for title in TITLES.get(name, [])]
    texts = spark.createDataFrame(known + titled, "licence string, text string")
    with DIGESTS_FILE.open(encoding="utf-8", newline="") as lines:
        listed = [(row["digest"], row["licence"]) for row in csv.DictReader(lines, delimiter="\t")]
    return texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").union(
        spark.createDataFrame(listed, "digest string, licence string")).dropDuplicates(["digest"])


def digests_of_files(spark: SparkSession, folder: str, names: dict[str, str]) -> DataFrame:
    """``licence, digest`` of the licence texts in ``folder``, as ``DIGESTS_FILE`` lists them.

    ``names`` maps file names to SPDX identifiers.  Each text counts with and without its title, with and
    without what follows its last term, and with web addresses of either kind.
    """
    files = [(name, (Path(folder) / file).read_text(encoding="utf-8")) for file, name in names.items()]
    texts = spark.createDataFrame(files, "licence string, text string")
    title, end = r"\A\s*([^\n]+\n)+\s*\n", r"(?s)\n\s*(END OF TERMS AND CONDITIONS).*\z"
    for changed in (F.regexp_replace("text", title, ""), F.regexp_replace("text", end, "\n$1"),
                    F.regexp_replace("text", end, ""), F.replace("text", F.lit("https:"), F.lit("http:"))):
        texts = texts.union(texts.select("licence", changed))
    return texts.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Documents that are a known licence text as a whole, or hold one as a line.

    ``known`` has ``digest, licence`` (see ``known_digests``).  Returns one row per
    input row: ``doc_id, digest`` of the whole canonical text, ``licence`` if that is known,
    and ``notices``, the licences whose text stands on a line of its own, sorted.  Null and
    empty texts match nothing.  Rows that repeat an id share their notices; rows without an
    id have none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = texts.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", F.sha2(canonical(F.col("line")), 256).alias("digest"))
    notices = lines.join(known, "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = texts.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return whole.join(known, "digest", "left").join(notices, "doc_id", "left").select(
        "doc_id", "digest", "licence",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
