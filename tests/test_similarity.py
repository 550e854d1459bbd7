"""Fuzzy matching tests and brute-force references. All names and misspellings are synthetic."""

from itertools import combinations

from tests.support import assert_same_rows, order, write_tables
from tillroll.queries.quality import unmatched_product_suggestions


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_similar_pairs(texts: dict, threshold: float) -> dict:
    trigrams = {key: set(zip(text, text[1:], text[2:])) for key, text in texts.items()}
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(texts), 2)
    }
    return {pair: score for pair, score in jaccard_scores.items() if score >= threshold}


def test_suggests_closest_product_name_by_edit_distance(spark, tmp_path):
    long_name = "Shelf " + "with hooks, " * 60
    catalog_names = ["Lamp", "Lamp", " LAMP", "Ramp", "Rake", long_name, None]
    order_products = ["lamp\t", "Rkae", "Damp", "Sofa", long_name + "xx", "Lamp", None]
    orders = [order(product=name) for name in order_products] + [
        order(product="Sofa", status="refund")
    ]
    products = [("P", name, None, 1.0) for name in catalog_names]
    data_dir = write_tables(tmp_path, raw_orders=orders, raw_products=products)
    assert_same_rows(
        unmatched_product_suggestions(spark, data_dir),
        [
            ("lamp\t", 1, 10.0, " LAMP", 0),
            ("Rkae", 1, 10.0, "Rake", 2),
            ("Damp", 1, 10.0, " LAMP", 1),
            ("Sofa", 2, 10.0, None, None),
            (long_name + "xx", 1, 10.0, None, None),
        ],
    )
