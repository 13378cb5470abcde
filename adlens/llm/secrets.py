"""Secrets in texts: clear ones by pattern, weak ones by the company they keep.

Assignments, access keys and long hexadecimal strings are reported wherever they
stand. Account names, opaque strings and service addresses are common and
harmless alone. Together they are a credential: an interval join finds the
opaque strings that have an account name or an access key within reach, and
reports both, with any service address near them.

Everything runs on built-in functions. Positions are code points from 0, ends
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.row_copies import row_key
from adlens.llm.storage import stored

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"  # whole runs of 20 characters or more
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = r"(?i)(?:\b|(?<=_))(?:user(?:name)?|login|account|client_?id|access_?(?:key_?)?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}"
# An access key with fewer than 16 characters around it is the key alone, not a secret beside it.
_KEY_ALONE = r"[A-Za-z0-9+/_-]{0,15}AKIA[A-Z0-9]{16,}+[A-Za-z0-9+/_-]{0,15}(?![A-Za-z0-9+/_-])"
OPAQUE = rf"(?<![A-Za-z0-9+/_-])(?!{_KEY_ALONE})(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{{16,}}"
ENDPOINT = r"(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|redis|amqp|mongodb)://[^\s\"'<>]+"

KINDS = ("assign", "access", "hex", "identifier", "opaque", "endpoint")
REACH = 200  # code points between the parts of one credential
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches whose ``group`` has ``least`` characters: matches and the gaps between them, added up."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    part = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gaps"]
        end = start + match["whole"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(match["part"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    matches = F.filter(F.arrays_zip(gaps.alias("gaps"), whole.alias("whole"), part.alias("part")), lambda m: m["whole"].isNotNull())
    none = F.lit(None).cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array().cast(_SPANS)).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(matches, start, step)["found"]).otherwise(F.array().cast(_SPANS))


def _linked(found: DataFrame) -> DataFrame:
    """(row_key, linked) for rows in which parts of a credential stand together.

    An access key is a part too: beside a secret it names the account, beside an
    account name it is what that account uses. ``linked`` leaves it out, as
    ``base`` has it.
    """
    access = F.filter("base", lambda s: s["kind"] == KINDS.index("access"))
    kinds = sum(((F.size(spans) > 0).cast("int") for spans in ("identifiers", "opaque", access)), F.lit(0))
    parts = found.where(kinds >= 2).select(
        "row_key", F.explode(F.concat("identifiers", "opaque", "endpoints", access)).alias("part")).distinct()
    near = Window.partitionBy("row_key").orderBy("part.start").rangeBetween(-REACH, REACH)

    def has(kind: str) -> Column:
        return F.max((F.col("part.kind") == KINDS.index(kind)).cast("int")).over(near)

    kind = F.col("part.kind")
    paired = (has("identifier") + has("opaque") + has("access") >= 2) & (kind != KINDS.index("endpoint"))
    linked = parts.select("row_key", "part", paired.alias("paired"))
    # An address belongs to a pair beside it; alone it is no secret.
    together = linked.select("row_key", "part", F.max("paired").over(near).alias("near_pair"), "paired").where(
        F.when(kind == KINDS.index("endpoint"), F.col("near_pair")).otherwise(F.col("paired")) & (kind != KINDS.index("access")))
    return together.groupBy("row_key").agg(F.collect_list("part").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row of ``docs`` (doc_id, text).

    ``base`` holds the clear secrets and ``spans`` also the linked parts, each
    an array of (start, kind, end) in order; kind counts along ``KINDS``. Null
    and empty texts have none. Repeated rows have the same spans each; other
    columns are ignored; no rows give none.
    """
    text = F.col("text")
    base = F.concat(_spans(text, "assign", ASSIGN, 2, 6), _spans(text, "access", ACCESS), _spans(text, "hex", HEX))
    found = stored(docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        "doc_id", row_key().alias("row_key"), F.array_sort(base).alias("base"),
        _spans(text, "identifier", IDENTIFIER).alias("identifiers"),
        _spans(text, "opaque", OPAQUE).alias("opaque"),
        _spans(text, "endpoint", ENDPOINT).alias("endpoints")), "secrets")
    spans = F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(_SPANS))))
    return found.select("doc_id", "row_key", "base").join(_linked(found), "row_key", "left").select("doc_id", "base", spans.alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
