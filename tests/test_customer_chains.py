"""Customer chains: names that differ by case, white space or single typing errors."""

from __future__ import annotations

import random

import pytest

from oracle import assert_same_rows
from salesmart.operators.similar_names import one_edit_links, spread_smallest
from salesmart.plans.customer_chains import CUSTOMER_CHAINS_SQL, chains_of, customer_chains


@pytest.mark.parametrize("star", ["small_star", "odd_star"])
def test_chains_match_sql(spark, request, star):
    path = request.getfixturevalue(star)
    assert_same_rows(customer_chains(spark, path), path, CUSTOMER_CHAINS_SQL)


def test_codes_join_directly_and_through_others(spark):
    # Made-up names: a chain of typing errors, short names, accents and a missing name.
    names = ["Nimbus", " nimbus\t", "nimbsu", "nimbs", "nimbuss", "Acme", "Acne", "Café Noir", "Cafe Noir", "Cafe  Noire", None, None, ""]
    rows = spark.createDataFrame(list(enumerate(names)), "customer_code bigint, customer string")
    found = {r.customer_code: (r.chain, r.chain_codes) for r in chains_of(rows).collect()}
    assert {found[code] for code in (0, 1, 2, 3, 4)} == {("nimbus", 5)}
    assert found[5] == ("acme", 1) and found[6] == ("acne", 1)  # too short to be compared
    assert found[7] == found[8] == ("cafe noir", 2) and found[9] == ("cafe  noire", 1)
    assert found[10] == found[11] == (None, 2) and found[12] == ("", 1)
    assert chains_of(rows.limit(0)).collect() == []


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_components_equal_comparing_all_pairs(spark):
    pick = random.Random(5)
    names = sorted({"".join(pick.choices("ab\U0001f600", k=pick.randint(4, 9))) for _ in range(150)})
    root = {name: name for name in names}
    for _ in names:  # smallest names spread until every component has one
        for a in names:
            for b in names:
                if min(len(a), len(b)) >= 5 and near(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in names for b in names if min(len(a), len(b)) >= 5 and near(a, b)):
            break
    table = spark.createDataFrame([(name,) for name in names], "name string")
    assert dict(map(tuple, spread_smallest(table, one_edit_links(table)).collect())) == root
