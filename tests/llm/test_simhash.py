"""SimHash components against comparing every pair. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash

from waterline.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"
rng = random.Random(11)


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] if len(words) >= 4 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """(doc_id, fingerprint, component_id) by comparing all pairs."""
    prints = [plain_fingerprint(t) for _, t in rows]
    ids = [i for i, _ in rows]
    best, changed = list(ids), True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if bin(prints[a] ^ prints[b]).count("1") <= 4 and (best[a] is None or (best[b] is not None and best[b] < best[a])) and best[b] != best[a]:
                    best[a], changed = best[b], True
    return sorted(zip(ids, prints, best), key=str)


def flip(value, bits):
    return value ^ sum(1 << k for k in rng.sample(range(64), bits))


def test_every_codeword_is_3_bits_from_its_words():
    words = np.arange(0, 1 << 23, 97)
    nearest = simhash.codewords(words)[:, 0]
    counts = np.bincount(simhash.codewords(np.arange(1 << 23))[:, 0])
    assert len(nearest) == len(words) and len(counts) == 4096 and set(counts) == {2048}


@pytest.mark.parametrize("bits", range(5))
def test_near_fingerprints_share_a_key(bits):
    first = [rng.getrandbits(64) for _ in range(20_000)]
    a, b = simhash.keys(np.array(first, np.uint64)), simhash.keys(np.array([flip(x, bits) for x in first], np.uint64))
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).all()


def test_links_connect_all_that_are_near():
    hub = rng.getrandbits(64)
    prints = np.array([flip(hub, rng.randint(0, 4)) for _ in range(300)] + [rng.getrandbits(64) for _ in range(300)], np.uint64)
    order = rng.sample(range(600), 600)
    prints = prints[order]
    buckets = np.repeat(np.arange(3), 200)
    a, b = simhash.near_links(buckets, prints)
    assert len(a) < 1000 and (np.bitwise_count(prints[a] ^ prints[b]) <= 4).all() and (buckets[a] == buckets[b]).all()
    root = np.arange(600)
    for _ in range(600):
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (buckets[:, None] == buckets)
    assert (root[:, None] == root)[near].all()


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)  # so that keys are split
    base = " ".join(rng.choice("Ab cd Éf 日本 gh ij kl".split()) + str(rng.randint(0, 99)) for _ in range(300))
    texts = [None, "", " \n", "one", "Two Words", "two\twords", base, base, base.upper(), "É É É É É"]
    for _ in range(60):
        words = base.split(" ")
        words[rng.randrange(300)] = "new"
        texts.append(" ".join(words))
    texts += [" ".join(str(rng.randint(0, 9)) for _ in range(rng.randint(1, 6))) for _ in range(60)] + [base * 300]
    rows = [(500 - k, t) for k, t in enumerate(texts)] + [(None, base), (None, "alone with no id at all"), (500, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = simhash.fingerprint_components(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=str) == plain_components(rows)


def test_empty_table(spark):
    assert simhash.fingerprint_components(spark.createDataFrame([], SCHEMA)).collect() == []
