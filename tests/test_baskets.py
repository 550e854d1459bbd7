"""Test frequent pair and itemset mining against brute-force counts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support import make_df, collect_rows
from tillroll.operators import baskets as basket_operators
from tillroll.operators.baskets import find_frequent_pairs, find_frequent_itemsets


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = Random(4)
    random_baskets = [
        sorted(rng.sample(range(12), rng.randrange(1, 6))) for _ in range(120)
    ]
    return (
        random_baskets
        + [[1, 3, 5, 7, 11]] * 6
        + [list(range(14))] * 3
        + [[12, 13]] * 2
        + [[]]
    )


def count_frequent_itemsets(baskets: list[list[int]], sizes, min_count: int) -> dict:
    counts = Counter(
        itemset
        for basket in baskets
        for n in sizes
        for itemset in combinations(basket, n)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("min_count", [1, 5, 6, 200])
def test_pair_counts_are_exact(spark, monkeypatch, baskets, min_count):
    monkeypatch.setattr(basket_operators, "_CHUNK_ITEMS", 40)
    baskets_df = make_df(spark, "basket int, items array<int>", enumerate(baskets))
    actual = {
        (a, b): count
        for a, b, count in collect_rows(find_frequent_pairs(baskets_df, min_count))
    }
    assert actual == count_frequent_itemsets(baskets, [2], min_count)


def test_finds_frequent_itemsets_of_all_sizes(spark, either_size, baskets):
    baskets_df = make_df(spark, "basket int, items array<int>", enumerate(baskets))
    actual = [
        (tuple(items), count)
        for items, count in collect_rows(find_frequent_itemsets(baskets_df, 8))
    ]
    assert sorted(actual) == sorted(
        count_frequent_itemsets(baskets, range(1, 7), 8).items()
    )
    assert max(len(items) for items, _ in actual) == 5
