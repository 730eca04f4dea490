"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers that follow a
fixed form are found first. They are the seeds of a bootstrap: the words in
front of them become patterns, and every other token with a digit or an @ is a
possible instance of the patterns it follows. Patterns are scored by the share
of their instances that are known, instances by the patterns that hold them,
in turns; instances in high-confidence patterns are personal data too, though
no fixed form describes them.

All of it is DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.timeseries import bounded_broadcast
from cadence.session import materialize

#: Possessive forms of the patterns: they match the same text and never backtrack into long tokens.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold to have a valid match at all; most texts have none of it, and finding that out is cheap.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
#: Tokens with a digit or an @, the possible instances of a context pattern.
IDENTIFIER = r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"
CONTEXT_CHARS = 40


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str, sign: str, context: bool = False) -> Column:
    """``(start, end, value[, before])`` of each match, in code points; none where ``sign`` does not match."""
    kind = "array<struct<start:int,end:int,value:string" + ",before:string" * context + ">>"

    def placed(gaps: Column) -> Column:
        def step(state: Column, value: Column) -> Column:
            gap = F.get(gaps, F.size(state["found"]))
            start = state["at"] + F.length(gap)
            fields = [start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")]
            if context:
                fields.append(F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))
            return F.struct((start + F.length(value)).alias("at"), F.concat(state["found"], F.array(F.struct(*fields))).alias("found"))

        return F.aggregate(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), step, lambda s: s["found"])

    return F.when(text.rlike(sign), _let(F.split(text, pattern, -1), placed)).otherwise(F.array().cast(kind))


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return _let(digits, lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def fixed_form_spans(text: Column, context: bool = False) -> Column:
    """All spans with a fixed form, ``(rank, kind, start, end, value[, before])``, ordered by kind and start."""
    names = ["start", "end", "value"] + ["before"] * context

    def of_kind(rank: int, kind: str) -> Column:
        spans = F.filter(_matches(text, PATTERNS[kind], SIGNS[kind], context), lambda m: _valid(kind, m["value"]))
        return F.transform(spans, lambda m: F.struct(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), *[m[n].alias(n) for n in names]))

    return F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)])


def _pattern(before: Column) -> Column:
    """The two words in front of a token, in lower case; NULL where there are fewer."""
    words = F.filter(F.split(F.lower(before), r"\s+"), lambda w: w != "")
    return _let(words, lambda w: F.when(F.size(w) >= 2, F.concat_ws(" ", F.element_at(w, -2), F.element_at(w, -1))))


def contextual_instances(
    seeds: DataFrame, candidates: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 3
) -> DataFrame:
    """Score patterns and instances in turns; return the instances to accept.

    ``seeds(pattern, value, kind)`` are known, ``candidates(pattern, value)`` are
    not. A pattern's score for a kind is the summed confidence of its distinct
    values over their number plus one; patterns with less than ``support`` of
    summed confidence have none. A value's confidence is that of at least one of
    its patterns being right. Returns ``(value, kind)`` with ``confidence`` or more.
    """
    known = seeds.where("pattern IS NOT NULL").distinct().withColumn("seed", F.lit(1.0))
    kinds = known.select("pattern", "kind").distinct()
    possible = candidates.where("pattern IS NOT NULL").distinct().join(kinds, "pattern").withColumn("seed", F.lit(0.0))
    edges = materialize(known.unionByName(possible).groupBy("pattern", "value", "kind").agg(F.max("seed").alias("seed")))
    totals = edges.select("pattern", "value").distinct().groupBy("pattern").agg(F.count("*").alias("values"))
    beliefs = edges.groupBy("value", "kind").agg(F.max("seed").alias("belief"))
    for _ in range(rounds):
        scores = (
            edges.join(beliefs, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("belief").alias("mass"))
            .where(F.col("mass") >= support).join(totals, "pattern")
            .select("pattern", "kind", (F.col("mass") / (F.col("values") + 1)).alias("score"))
        )
        beliefs = materialize(
            edges.join(scores, ["pattern", "kind"], "left").groupBy("value", "kind").agg(
                F.greatest(F.max("seed"), 1 - F.exp(F.sum(F.log(1 - F.coalesce("score", F.lit(0.0)))))).alias("belief"))
        )
    fresh = beliefs.join(seeds.select("value").distinct(), "value", "left_anti")
    return fresh.where(F.col("belief") >= confidence).groupBy("value").agg(F.max_by("kind", "belief").alias("kind"))


def _scanned(docs: DataFrame) -> DataFrame:
    """Fixed-form spans and remaining identifier-like tokens per row, written once; texts stay behind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.select("doc_id", F.xxhash64("text").alias("text_key"), fixed_form_spans(text, True).alias("base"),
                        _matches(text, IDENTIFIER, "[0-9@]", True).alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    trimmed = F.transform(free, lambda t: _let(
        F.regexp_extract(t["value"], r"^[\p{Punct}&&[^+@]]*+(.*?)[\p{Punct}]*+$", 1),
        lambda v: F.struct((t["start"] + F.greatest(F.instr(t["value"], v) - 1, F.lit(0))).alias("start"),
                           v.alias("value"), _pattern(t["before"]).alias("pattern"))))
    return materialize(spans.select("doc_id", "text_key", "base", F.filter(trimmed, lambda t: t["value"] != "").alias("others")))


def _discovered(scanned: DataFrame) -> DataFrame:
    """``(hit_id, hit_key, extra)``: the spans that context adds, for the rows that have any."""
    base = scanned.select(F.explode("base").alias("b")).select(
        _pattern(F.col("b.before")).alias("pattern"), F.col("b.value").alias("value"), F.col("b.kind").alias("kind"))
    others = scanned.select("doc_id", "text_key", F.explode("others").alias("o")).select("doc_id", "text_key", "o.*")
    accepted = contextual_instances(base, others.select("pattern", "value"))
    ranks = F.create_map(*[F.lit(x) for pair in zip(PATTERNS, range(len(PATTERNS))) for x in pair])
    return (
        others.join(bounded_broadcast(accepted), "value")
        .select("doc_id", "text_key", F.struct(
            ranks[F.col("kind")].alias("rank"), "kind", "start", (F.col("start") + F.length("value")).alias("end")).alias("span"))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(F.collect_set("span").alias("extra"))
    )


def _same_row() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the number of fixed-form spans by kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of those spans and
    ``spans``, which also has those found by context. Spans are written
    ``kind:start:end`` in code points, ordered by kind and start, and joined by
    commas. NULL and empty texts have none; repeated rows give equal rows.
    """
    scanned = _scanned(docs)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda b: b["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.transform("base", lambda b: F.struct(b["rank"], b["kind"], b["start"], b["end"]))
    nothing = F.array().cast("array<struct<rank:int,kind:string,start:int,end:int>>")
    return scanned.join(_discovered(scanned), _same_row(), "left").select(
        "doc_id",
        *[counted(kind) for kind in PATTERNS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat(base.cast("array<struct<rank:int,kind:string,start:int,end:int>>"),
                                      F.coalesce("extra", nothing)))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced as one, by the kind of the first. All rows and columns stay; ``n_chars``, where there
    is one, follows the new text.
    """
    extra = _discovered(_scanned(docs)).withColumnRenamed("extra", "_extra")
    # The row as one column, so that no name of its columns can clash.
    keyed = docs.select(F.struct("*").alias("_row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = keyed.join(extra, _same_row(), "left")
    kind = "array<struct<start:int,end:int,kind:string>>"
    spans = F.array_sort(F.concat(*[
        F.transform(c, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).cast(kind)
        for c in (fixed_form_spans(F.col("text")), F.coalesce("_extra", F.array().cast("array<struct<rank:int,kind:string,start:int,end:int>>")))]))

    def step(state: Column, s: Column) -> Column:
        between = F.substr(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(state["out"], between, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out")))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substr(F.col("text"), s["at"] + 1, F.length("text"))))
    changed = {"text": F.col("text"), **({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})}
    return joined.withColumn("text", clean).select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
