"""Divergences of sources against a plain reading of the rules. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from waterline.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, count string, term string"
rng = random.Random(2)


def expected(rows, top):
    occurrences, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        occurrences[lang, source].update(words)
        documents[lang].update(set(words))
    kept = {lang: [t for t, n in documents[lang].items() if n >= 3] for lang, _ in groups}

    def shares(lang, counts):
        total = sum(counts[t] for t in kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept[lang])) for t in kept[lang]}

    out = []
    for lang, source in groups:
        p, own = shares(lang, occurrences[lang, source]), occurrences[lang, source]
        pairs = []
        for other in (s for g, s in groups if g == lang and s != source):
            q = shares(lang, occurrences[lang, other])
            pairs.append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in p)))
        q = shares(lang, sum((occurrences[g] for g in groups if g[0] == lang), Counter()))
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in p if own[t] and p[t] > q[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, n) for n, (item, value) in enumerate(ranked, 1) if part == "pair" or n <= top]
    return sorted(out)


def rows():
    words = ["".join(rng.choices("abcdeé日", k=rng.randint(1, 3))) for _ in range(300)] + ["Über", "İx", "don't", "a1b"]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 120))).title() for _ in range(150)]
    made = [(k, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]), "x", "y") for k, t in enumerate(texts)]
    odd = [(None, None, None, None, None, None), (1, "", "xx", "lone", "", ""), (2, None, "en", "silent", "", ""), (3, "word " * 50_000, "en", "s1", "", "")]
    return [*made, *odd, made[0], made[0]]


@pytest.mark.parametrize("top", [5, 200])
def test_equals_the_plain_rules(spark, monkeypatch, top):
    data = rows()
    got = sd.divergences(spark.createDataFrame(data, SCHEMA).repartition(4), top=top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(data, top)


def test_only_terms_with_k_better_ones_go():
    for k in (1, 3, 20):
        own, overall = (np.array([rng.randint(1, 40) for _ in range(3000)]) for _ in range(2))
        better = (own >= own[:, None]) & (overall <= overall[:, None]) & (np.arange(3000) < np.arange(3000)[:, None])
        assert sd.undominated(own, overall, k).tolist() == np.flatnonzero(better.sum(axis=1) < k).tolist()


def test_empty_table(spark):
    assert sd.divergences(spark.createDataFrame([], SCHEMA)).collect() == []
