"""Document quality rules with a verdict on the host a document comes from.

SQL expressions count the words, symbols, repeated lines and words in repeated
five-word windows of a document. Documents that fail a firm rule go. The
failures of softer rules are summed per host, and the host's failure rate is
drawn towards the rate of all hosts by a beta prior fitted to their spread, so
that a host with few documents isn't judged by chance. The shrunken rate sets how
strict the soft rules are for the host's documents: their limits hold as they are
where it is average or worse, and are wider the better the host is. A document that
passes all rules stays, whatever its host.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import stored

SPACE = r"[\x20\x09-\x0D]"
NO_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
MAX_WIDTH = 3.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, not at each use inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words stand in a five-word window that the text holds twice or more."""
    def windows(w: Column) -> Column:
        first = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW))))

    def covered(placed: Column) -> Column:
        twice = F.filter(placed, lambda x, j: F.coalesce(x["h"] == F.get(placed, j - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(placed, j + 1)["h"], F.lit(False)))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(placed, covered))

    return let(let(words, windows), count)


def soft_failure(m: Column, width: Column | float = 1.0) -> Column:
    """Whether the counts exceed the soft limits, which are ``width`` times as wide as usual."""
    return (m["n_symbols"] > width * MAX_SYMBOLS_PER_WORD * m["n_words"]) | (m["n_dup_lines"] > width * MAX_DUPLICATE_LINES * m["n_lines"])


def measures(text: Column) -> Column:
    """The counts of one text and whether it fails the firm and the soft rules; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counted(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"), F.size(x).alias("all"))).alias("lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"))

    def judged(m: Column) -> Column:
        firm = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        return F.struct(m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
                        m["lines"]["repeated"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
                        firm.alias("base_failed"), m["lines"]["all"].alias("n_lines"))

    def finished(m: Column) -> Column:
        return F.struct(*(m[c].alias(c) for c in COUNTS), m["base_failed"].alias("base_failed"),
                        (m["base_failed"] | soft_failure(m)).alias("failed"), m["n_lines"].alias("n_lines"))

    return let(let(let(F.array_remove(F.split(text, f"{SPACE}+"), ""), counted), judged), finished)


def host_rates(measured: DataFrame) -> DataFrame:
    """The shrunken failure rate of each host and how wide the soft limits are there: (host, host_rate, width).

    The prior's mean is the rate of all documents. Its weight, in documents,
    follows from how much more the hosts' rates differ than chance explains. The
    limits widen with the square of how much lower than the mean a host's rate is,
    up to MAX_WIDTH times.
    """
    hosts = measured.groupBy(F.col("_host").alias("host")).agg(F.count("*").alias("n"), F.sum(F.col("_rules.failed").cast("long")).alias("k"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.count("*").alias("hosts")).first()
    if not total.n:
        return hosts.select("host", F.lit(0.0).alias("host_rate"), F.lit(1.0).alias("width"))
    mean = total.k / total.n
    spread = hosts.agg(F.sum(F.col("n") * (F.col("k") / F.col("n") - mean) ** 2)).first()[0] / total.n
    beyond_chance = spread - mean * (1 - mean) * total.hosts / total.n
    weight = mean * (1 - mean) / beyond_chance - 1 if beyond_chance > 0 else float("inf")
    weight = min(max(weight, 1.0), float(total.n))
    rates = hosts.select("host", ((F.col("k") + weight * mean) / (F.col("n") + weight)).alias("host_rate"))
    better = F.when(F.col("host_rate") < mean, mean / F.col("host_rate")).otherwise(1.0)
    return rates.withColumn("width", F.least(better * better, F.lit(MAX_WIDTH)))


def judge(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns of ``docs`` (all, or those named) with ``_rules``: the counts, the host's rate and ``kept``.

    Needs ``text`` and ``source`` (the host; NULL is a host of its own). A NULL or
    empty text has no words and isn't kept. Repeated rows are judged alike. Other
    columns pass through. An empty table gives no rows.
    """
    columns = columns or tuple(docs.columns)
    measured = stored(docs.select(*columns, measures(F.col("text")).alias("_rules"), F.col("source").alias("_host")), "rules")
    rates = stored(host_rates(measured).select(F.col("host").alias("_name"), F.col("host_rate").alias("_rate"), F.col("width").alias("_width")), "hosts")
    joined = measured.join(rates, F.col("_host").eqNullSafe(F.col("_name")), "left")
    keep = ~F.col("_rules.base_failed") & ~soft_failure(F.col("_rules"), F.col("_width"))
    return joined.select(*columns, F.struct(*(f"_rules.{c}" for c in [*COUNTS, "base_failed", "failed"]), F.col("_rate").alias("host_rate"), keep.alias("kept")).alias("_rules"))


def passing(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    return judge(docs).where("_rules.kept").drop("_rules")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge(docs, "doc_id").select("doc_id", "_rules.*")
