"""Linked accounts against a plain search: chains, a premise shared by many, NULL premises, repeated rows."""

import random
from collections import defaultdict

from waterline.plans import enrichment
from waterline.session import work_path


def expected(rows):
    accounts = {(p, n) for p, n, _ in rows}
    at = defaultdict(set)
    for p, n, premise in rows:
        for hub in [("p", p), ("n", n)] + [("r", premise)] * (premise is not None):
            at[hub].add((p, n))
    near = defaultdict(set)
    for members in at.values():
        for a in members:
            near[a] |= members
    out, seen = set(), set()
    for start in accounts:
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        premises = {r for p, n, r in rows if (p, n) in group and r is not None}
        out |= {(*a, min(n for _, n in group), len(group), len(premises)) for a in group}
    return out


def test_equals_a_plain_search(spark):
    rng = random.Random(8)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    rows = [(f"P{k}", str(n), f"R{k + d}") for k, n in enumerate(chain) for d in (0, 1)]  # neighbours share a premise
    rows += [(f"Q{k}", f"0{k}", "shared by many") for k in range(200)]
    rows += [("X", "1", None), ("Y", "2", None), ("Y", "3", None), ("x", "01", None), ("Z", "1", None), ("P0", "9 ", "R0"), ("", "", "")]
    rows += [(f"S{rng.randint(0, 60)}", f"a{rng.randint(0, 60)}", rng.choice([None, f"T{rng.randint(0, 80)}"])) for _ in range(60)]
    rows += rng.sample(rows, 40)
    root = work_path(spark, "accounts-test")
    schema = "business_partner_number string, connection_contract_number string, premise_id string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/connection_contracts.parquet")
    got = enrichment.linked_accounts(spark, root).collect()
    assert len(got) == len({r[:2] for r in rows}) and {tuple(r) for r in got} == expected(rows)


def test_no_accounts(spark):
    root = work_path(spark, "accounts-test")
    spark.createDataFrame([], "business_partner_number string, connection_contract_number string, premise_id string").write.parquet(f"{root}/connection_contracts.parquet")
    assert enrichment.linked_accounts(spark, root).collect() == []
