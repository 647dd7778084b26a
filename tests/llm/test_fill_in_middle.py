"""Texts rearranged around a gap against a plain reading of the rules, and back again. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from waterline.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, fim string, output string"
rng = random.Random(3)
ODD = [None, "", "a", " ", "<P>", "see <M> there", "<", "<<P", "ß", "naïve café 日本語 ok", "a\x00b\nc\r\n", "x" * 5000, "1,234.5 & more\t\n"]
TEXTS = ODD + ["".join(rng.choices("abcXYZ <>PSM,1é\n日😀", k=rng.randint(1, 80))) for _ in range(400)] + ["word, " * 60_000]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_rules_and_is_restored(spark):
    rows = [(k, t, "old", "kept") for k, t in enumerate(TEXTS)] + [(None, "no id here", None, None), (3, "a", "repeated", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = fim.with_middle_last(docs).withColumn("back", fim.restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(got) == len(rows) and {r.output for r in got} == {"kept", None}
    for r in got:
        assert tuple(r.fim) == expected(r.doc_id, r.text), (r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.fim.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fim.with_middle_last(spark.createDataFrame([], SCHEMA)).collect() == []
