"""Find licences by the digest of their canonical text.

Case, punctuation, white space, copyright lines and equivalent spellings do not
change a licence. They are normalised away, and what is left is looked up by
its digest: the whole text of a document, each of its lines and paragraphs as a
text of its own, and every run of words that begins like a known licence and is
as long.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.timeseries import bounded_broadcast

#: Spellings that mean the same in a licence; the first becomes the second.
EQUIVALENTS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "favour": "favor", "organisation": "organization", "v": "version",
}
#: Identifiers and usual short notices of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
#: Lines that name a holder, but not those of a licence's own sentences that happen to begin with "copyright" or "(c)".
COPYRIGHT_LINE = (
    r"(?im)^(?:(?!\(c\))[\s\p{Punct}])*+(?:copyright\b(?!\W*+(?:and|are|disclaimers?|doctrines|holders?|if|interests?|laws?|licen[cs]es?|notices?|of"
    r"|on|or|owners?|ownership|permissions?|resulting|statements?|treaty)\b)|\(c\)(?=.*\b[0-9]{4}\b|.{0,40}$)|©|all rights reserved\b).*+$")
#: What a BSD licence says about its holder, and the marks of its clauses.
BSD_NAMES = (
    r"(?<= )[1-4a-d] (?=redistributions |neither )|(?<=neither the name of ).{1,200}?(?= nor the names? of )"
    r"|(?<=software is provided by ).{1,200}?(?= as is )|(?<=in no event shall ).{1,200}?(?= be liable )")
#: Characters of a canonical text from which on it is also found inside other paragraphs.
LEAST_INSIDE = 400
OPENING = 60


def canonical(text: Column) -> Column:
    """A licence text without what may differ between copies of it; empty for NULL."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, " "))
    words = F.split(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]++", " ")), " ")
    same = F.create_map(*[F.lit(x) for pair in EQUIVALENTS.items() for x in pair])
    form = F.array_join(F.transform(words, lambda w: F.coalesce(F.element_at(same, w), w)), " ")
    return F.transform(F.array(form), lambda f: F.when(
        f.contains("redistributions of source code must retain"), F.regexp_replace(f, BSD_NAMES, "")).otherwise(f))[0]


def common_licenses() -> list[tuple[str, str]]:
    """``(license_id, text)`` of the notices above and of the full texts beside this module.

    Form feeds part a text's heading, its terms and what may follow them; the
    terms count with and without the others.
    """
    known = list(NOTICES)
    for file in sorted((f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name):
        parts = file.read_text(encoding="utf-8").split("\f")
        known += [(file.name[:-4].split("_")[0], "\n".join(parts[start:end])) for start in (0, 1) for end in range(2, len(parts) + 1)]
    return known


def _inside(form: Column, openings: Column) -> Column:
    """Digests of the runs of words in a canonical text that begin with one of ``openings(opening, length)`` and are as long."""

    def digests(known: Column) -> Column:
        # An opening is letters, digits and single spaces, so it is its own pattern.
        pieces = F.split(form, known["opening"])
        return F.aggregate(
            F.slice(pieces, 1, F.size(pieces) - 1), F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("found")),
            lambda s, piece: F.struct(
                (s["at"] + F.length(piece) + F.length(known["opening"])).alias("at"),
                F.concat(s["found"], F.array(F.sha2(F.substr(form, s["at"] + F.length(piece), known["length"]), 256))).alias("found")),
            lambda s: s["found"])

    return F.flatten(F.transform(F.filter(openings, lambda known: form.contains(known["opening"])), digests))


def license_digests(texts: DataFrame) -> DataFrame:
    """``(license_id, digest, opening, length)`` of known licences ``texts(license_id, text)``; texts without words are left out."""
    forms = texts.select("license_id", canonical(F.col("text")).alias("form")).where("form <> ''")
    return forms.groupBy(F.sha2("form", 256).alias("digest")).agg(
        F.min("license_id").alias("license_id"), F.first(F.left("form", F.lit(OPENING))).alias("opening"), F.first(F.length("form")).alias("length"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences in each row of ``docs(doc_id, text)``.

    ``known(license_id, text)`` defaults to ``common_licenses()``. Returns
    ``doc_id``, ``text_license`` where the whole text is a licence, and
    ``licenses``, the sorted identifiers of all licences that are the whole text,
    a paragraph or a line of it, or stand anywhere in it if they are longer than a
    notice, joined by commas. NULL, empty and other texts
    have none; repeated rows give equal rows.
    """
    spark = docs.sparkSession
    found = license_digests(known or spark.createDataFrame(common_licenses(), "license_id string, text string")).collect()
    digests = spark.createDataFrame([(r.license_id, r.digest) for r in found], "license_id string, digest string")
    openings = F.array(*[F.struct(F.lit(o).alias("opening"), F.lit(n).alias("length")) for o, n in sorted(
        {(r.opening, r.length) for r in found if r.length >= LEAST_INSIDE})]).cast("array<struct<opening:string,length:int>>")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    # Most texts have one paragraph, which is the whole text and then read once.
    parts = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n"), F.split("text", r"\n[^\S\n]*\n\s*")))
    found = (
        rows.select("doc_id", "text_key", F.posexplode(parts).alias("part", "text"))
        .select("doc_id", "text_key", "part", canonical(F.col("text")).alias("form"))
        .select("doc_id", "text_key", "part", F.posexplode(F.concat(
            F.array(F.sha2("form", 256)),
            F.when((F.col("part") == 0) & (F.length("form") >= LEAST_INSIDE), _inside(F.col("form"), openings)).otherwise(F.array().cast("array<string>")))).alias("run", "digest"))
        .select("doc_id", "text_key", ((F.col("part") == 0) & (F.col("run") == 0)).alias("is_whole"), "digest")
        .join(bounded_broadcast(digests), "digest")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(F.max(F.when(F.col("is_whole"), F.col("license_id"))).alias("text_license"),
             F.array_join(F.array_sort(F.collect_set("license_id")), ",").alias("licenses"))
    )
    return rows.drop("text").join(
        found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left",
    ).select("doc_id", "text_license", F.coalesce("licenses", F.lit("")).alias("licenses"))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licences in every text of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
