"""Tests for purchase habit features against a pure-Python reference implementation."""

import math
import random

from basketcast.models.features import with_features
from basketcast.session import create_small_df
from tests.support import assert_same_rows, make_vocabulary

OTHER_INPUTS_SCHEMA = "hist_quantities array<array<double>>, hist_num_skus array<double>, hist_days_between array<double>"
HISTORY_SCHEMA = f"id bigint, hist_products array<array<string>>, hist_total_qty array<double>, {OTHER_INPUTS_SCHEMA}"


def reference_features(baskets, slots):
    if baskets is None or None in baskets:
        return {"seen": None, "basic_habits": None}
    encoded_baskets = [
        [{"A": 2, "B": 3, "C": 4}.get(code, 1) for code in basket[:slots]]
        for basket in reversed(baskets)
    ]
    purchases = [product for basket in encoded_baskets for product in reversed(basket)]
    seen = [*dict.fromkeys(purchases)]
    first_items = [basket[0] if basket else None for basket in encoded_baskets]
    habits = []
    for product in seen:
        log_first_count = math.log1p(first_items.count(product))
        first_item_features = [
            log_first_count,
            float(log_first_count > 0),
            log_first_count * len({*first_items}) / len(first_items),
            float(first_items[0] == product),
        ]
        habits.append(
            [
                1.0,
                math.log(purchases.count(product)),
                math.log(purchases.index(product) + 1),
                *first_item_features,
            ]
        )
    return {"seen": seen, "basic_habits": habits}


def test_habit_features_match_reference_without_per_product_array_scan(spark, capsys):
    rng = random.Random(1)
    codes = ["A", "B", "C", "unlisted", None]
    random_histories = [
        [rng.choices(codes, k=rng.randint(1, 5)) for _ in range(rng.randint(1, 6))]
        for _ in range(60)
    ]
    histories = [None, [None, ["A"]], [[], ["B"]], *random_histories, None]
    df = create_small_df(
        spark,
        [{"id": i, "hist_products": history} for i, history in enumerate(histories)],
        HISTORY_SCHEMA,
    )
    features_df = with_features(
        df, make_vocabulary(spark, *"ABC"), ["basic"], slots=3
    ).select("id", "seen", "basic_habits")
    assert_same_rows(
        features_df,
        [
            {"id": i, **reference_features(history, 3)}
            for i, history in enumerate(histories)
        ],
    )
    features_df.explain("extended")
    assert "array_position" not in capsys.readouterr().out
