"""Pairs of products in a basket, whatever its size."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from tillflow.operators import baskets


@pytest.mark.parametrize("block", [1, 3, 500])
def test_every_pair_of_a_basket_is_made_once(spark, block):
    # Made-up baskets: none, one, a few and many products, with letters beyond ASCII.
    sets = [([], 5), (["a"], 4), (["a", "b"], 3), (["Z", "a", "é"], 2), (sorted(f"p{i}" for i in range(20)), 7)]
    kinds = spark.createDataFrame(sets, "products array<string>, n bigint")
    expected = Counter({(a, b, n): 1 for products, n in sets for a, b in combinations(products, 2)})
    assert Counter(tuple(r) for r in baskets.product_pairs(kinds, block).collect()) == expected


def test_lift_compares_shared_baskets_with_chance(spark):
    # Made-up sales: four baskets, of which one repeats a product and one has no known customer.
    day, other = date(2025, 6, 1), date(2025, 6, 2)
    rows = [("c1", day, "cup"), ("c1", day, "tea"), ("c1", day, "tea"), ("c1", other, "tea"), ("c2", day, "cup"), ("c2", day, "tea"),
            ("c3", day, "pen"), ("CUST-00000", day, "cup"), ("CUST-00000", day, "pen")]
    sales = spark.createDataFrame(rows, "customer_id string, sale_date date, product_name string")
    got = [tuple(r) for r in baskets.products_bought_together(sales).collect()]
    assert got == [("cup", "tea", 2, 3, 2, pytest.approx(2 * 4 / (2 * 3)))]
