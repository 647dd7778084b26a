"""Secrets in documents, with weak candidates reported only beside their counterparts.

Firm kinds are found by their own pattern: assignments to a secret's name
(``assign``), cloud access identifiers (``access``) and long hexadecimal runs
(``hex``). Weak kinds, a plain account name (``id``), a value of a vaguely named
key (``key``) or an address of a service (``endpoint``), mean little alone. An
interval join looks for their counterparts within the same stretch of text: an
identifier or an endpoint counts beside a secret, a vague key beside an
identifier or an endpoint. Everything runs as SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import stored
from waterline.llm.quality_rules import let

SCOPE = 200
BLOCK = 200
GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
# kind: pattern, group that holds the value, least length of the value
FIRM = {
    "assign": (rf"(?i)(password|passwd|secret|token|api_?key){GIVEN}([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
WEAK = {
    "id": (rf"(?i)\b(client_?id|key_?id|user(?:name)?|login|account){GIVEN}([A-Za-z0-9+/_.@=-]+)", 2, 4),
    "key": (rf"(?i)\b(pass|pwd|key|auth|credential|signature|private_?key){GIVEN}([A-Za-z0-9+/_.=-]+)", 2, 8),
    "endpoint": (r"""(?i)\b(https?|jdbc|postgresql|mysql|mongodb|redis|amqp|ftp|ssh|s3)(?::[a-z]+)?://[^\x09-\x0D\x20"'<>]+""", 0, 10),
}
ORDER = [*FIRM, *WEAK]
SPANS = "array<struct<start:int,rank:int,end:int>>"


def blocks(found: Column) -> Column:
    """Numbers of the blocks that hold an array's entries, so that no array grows by single entries to any length."""
    return F.sequence(F.lit(0), F.floor(F.greatest(F.size(found) - 1, F.lit(0)) / BLOCK).cast("int"))


def spans(text: Column, kind: str) -> Column:
    """Where a kind's matches stand, leftmost first and not overlapping, without those whose value is too short.

    The text between the matches and the matches themselves add up to the positions.
    """
    pattern, group, least = (FIRM | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.zip_with(F.zip_with(F.split(text, pattern), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
                       values, lambda p, v: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), F.length(v).alias("value")))

    def place(held: Column) -> Column:
        """The spans of some parts, from 0 on, and the length of them all."""
        return F.aggregate(
            held, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda acc, p: F.struct(
                (acc["at"] + p["gap"] + p["size"]).alias("at"),
                F.when(p["value"] < least, acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                    (acc["at"] + p["gap"]).alias("start"), F.lit(ORDER.index(kind)).alias("rank"), (acc["at"] + p["gap"] + p["size"]).alias("end"))))).alias("spans")))

    def moved(found: Column, by: Column) -> Column:
        return F.transform(found, lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end")))

    placed = F.aggregate(
        let(F.filter(parts, lambda p: p["size"].isNotNull()), lambda held: F.transform(blocks(held), lambda k: place(F.slice(held, k * BLOCK + 1, BLOCK)))),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda acc, b: F.struct((acc["at"] + b["at"]).alias("at"), F.concat(acc["spans"], moved(b["spans"], acc["at"])).alias("spans")),
        lambda acc: acc["spans"])
    quick = {"access": text.contains("AKIA"), "hex": text.rlike(f"[0-9a-f]{{{least}}}"), "endpoint": text.contains("://")}.get(kind, text.rlike(pattern))
    return F.when(quick, placed).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns of ``docs`` (all, or those named) with ``_firm`` and ``_spans``: the firm spans and all spans, in order.

    Needs ``text``. Positions are code points, ends exclusive. A NULL or empty text
    has no spans; equal texts have equal spans. Other columns pass through. An
    empty table gives no rows.
    """
    columns = columns or tuple(docs.columns)
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = stored(docs.select(
        *columns, F.unhex(F.md5(text)).alias("_digest"),
        F.array_sort(F.concat(*(spans(text, k) for k in FIRM))).alias("_firm"),
        F.concat(*(spans(text, k) for k in WEAK)).alias("_weak")), "secrets")

    parts = scanned.where(F.size("_weak") > 0).select("_digest", F.explode(F.concat("_firm", "_weak")).alias("s")).select("_digest", "s.*").distinct()
    is_secret = F.col("rank").isin([ORDER.index(k) for k in ("assign", "hex", "key")])
    weak = F.col("rank") >= len(FIRM)
    linked = _beside(parts.where(is_secret & weak), parts.where(~is_secret)).union(_beside(parts.where(~is_secret & weak), parts.where(is_secret)))
    linked = stored(linked.groupBy(F.col("_digest").alias("_text")).agg(F.collect_set(F.struct("start", "rank", "end")).alias("_linked")), "linked")
    joined = scanned.join(linked, F.col("_digest") == F.col("_text"), "left")
    every = F.array_sort(F.concat("_firm", F.coalesce("_linked", F.array().cast(SPANS))))
    return joined.select(*columns, "_firm", every.alias("_spans"))


def _beside(candidates: DataFrame, others: DataFrame) -> DataFrame:
    """The candidates with at most SCOPE code points between them and one of the others in the same text.

    A candidate comes once for each block of the text in which it meets one.
    """
    first, last = F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)
    a = candidates.withColumn("block", F.explode(F.sequence(first, last)))
    b = others.select(F.col("_digest").alias("text"), F.col("start").alias("from"), F.col("end").alias("to"), F.explode(F.sequence(first - 1, last + 1)).alias("reach"))
    gap = F.greatest(a.start - b["to"], b["from"] - a.end)
    return a.join(b, (a._digest == b.text) & (a.block == b.reach) & (gap <= SCOPE), "left_semi").drop("block")


def described(found: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def masked(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by ``mask``.

    The text is cut into stretches of one block of spans each, then at the spans.
    """
    def reach(spans_: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(spans_, lambda s: s["end"])), F.lit(0))

    def pieces(part: Column, own: Column, start: Column) -> Column:
        return F.aggregate(
            own, F.struct(start.alias("at"), F.array().cast("array<string>").alias("kept")),
            lambda acc, s: F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] < acc["at"], acc["kept"]).otherwise(
                    F.concat(acc["kept"], F.array(part.substr(acc["at"] - start + 1, s["start"] - acc["at"]), F.lit(mask)))).alias("kept")),
            lambda acc: F.array_join(acc["kept"], ""))

    def block(k: Column) -> Column:
        start, own = reach(F.slice(found, F.lit(1), k * BLOCK)), F.slice(found, k * BLOCK + 1, BLOCK)
        return let(F.struct(start.alias("start"), own.alias("own")), lambda b: let(
            text.substr(b["start"] + 1, F.greatest(reach(b["own"]) - b["start"], F.lit(0))), lambda part: pieces(part, b["own"], b["start"])))

    whole = F.concat(F.array_join(F.transform(blocks(found), block), ""), text.substr(reach(found) + 1, F.length(text)))
    return F.when(F.size(found) == 0, text).otherwise(whole)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, each secret in their texts masked; other columns stay as they are."""
    found = find_secrets(docs)
    return found.withColumn("text", masked(F.col("text"), F.col("_spans"))).select(*docs.columns)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by firm kind, the digest of the firm spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    count = lambda kind: F.size(F.filter("_firm", lambda s: s["rank"] == ORDER.index(kind))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in FIRM), F.sha2(described(F.col("_firm")), 256).alias("base_sha256"),
                        described(F.col("_spans")).alias("spans"))
