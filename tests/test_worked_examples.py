"""Test report queries against hand-calculated results on a small synthetic dataset."""

import math

import pytest

from basketcast.queries import evaluation, orders, samples, sequences
from basketcast.queries.data_folder import load
from basketcast.session import create_small_df
from tests.support import (
    ORDER_SCHEMA,
    day,
    make_raw_lines,
    write_parquet,
    make_vocabulary,
)

# The order lines are split into six train rows, two val rows and two test rows.
LINE_FIELDS = (
    "customer_id",
    "employee_id",
    "order_date",
    "order_id",
    "product_code",
    "quantity",
    "declared_skus",
)
LINES = """
C1,E1,1/1/2025,O1,A,2,1
C1,E1,1/1/2025,O1,A,4,2
C1,E1,2/1/2025,O2,Z,3,x
,E2,2/1/2025,O2,Z,3,1
C1,E1,3/1/2025,,,9,1
C1,E1,4/1/2025,O3,a,4,2
C1,E1,4/1/2025,O3,B,4,2
C2,E1,5/1/2025,O1 ,B,5,1
C2,E1,1/2/2025,O4,A,1,2
C2,E1,1/2/2025,O4,B,1,2
"""
# C1 has 16 train orders, the first two on the same day. C2 has 15 train orders and one val order.
ORDERS = [
    ("train", "O10", "C1", 1, [*"AAZBBBBBBBC", "UNKNOWN"]),
    ("train", "O9", "C1", 1, ["A"]),
    *(("train", "again", "C1", 1 + 2 * i, ["A"]) for i in range(1, 15)),
    *(("train", "other", "C2", day_number, ["D"]) for day_number in range(1, 16)),
    ("val", "last", "C2", 40, ["E"]),
]
# The vocabulary maps product codes A-J to indices 2-11.
SEQUENCES = [
    (1, "val", "C1", 10, "R1", ["A", "B"], [2.0, 3.0]),
    (2, "val", "C1", 9, "R1", ["J"], [1.0]),
    (3, "val", "B1", 0, "R2", ["Z"], [1.0]),
    (4, "train", "C1", 0, "R1", ["J"], [1.0]),
    *(
        (500 - seq_no, "test", "C9", seq_no, "R1", ["B"], [1.0])
        for seq_no in range(130)
    ),
]
COMMON_SEQUENCE_FIELDS = {
    "employee_id": "E1",
    "hist_products": [["A"]] * 14 + [[*"BBBBBBBBBZC"]],
    "hist_quantities": [[1.0]] * 14 + [[1.0] * 11],
    "hist_total_qty": [float(step) for step in range(15)],
    "hist_num_skus": [2.0] * 15,
    "hist_days_between": [0.0] + [1.0] * 14,
    "target_num_skus": 0.0,
    "target_total_qty": 4.0,
    "days_until_next": 3.0,
    "last_hist_date": day(1),
    "target_date": day(4),
}
# LOW ranks low product indices first and misses every regression target.
# HIGH ranks high indices first and predicts the regression targets exactly.
LOW = ("low", [-float(idx) for idx in range(12)], 0.5, 2.0, 0.0)
HIGH = ("up", [*map(float, range(12))], 0.0, 4.0, 3.0)
SCORES = [
    *((sample_id, *LOW) for sample_id in (1, 1, 2, 3, 4, 999)),
    (1, *HIGH),
    (2, *HIGH),
    (4, *HIGH[:-1], math.nan),
]
LINE_ITEMS = [
    (9, 2, 1, 1.0),
    (9, None, 2, 2.0),
    (9, 3, 1, 0.0),
    (9, 4, 77, 1.0),
    *((key, 1, 1, 3.0) for key in range(10, 18)),
]


@pytest.fixture(scope="module")
def folder(spark, tiny_data, tmp_path_factory):
    def make_df(rows, schema):
        column_names = [column.split()[0] for column in schema.split(", ")]
        return create_small_df(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    def make_order_row(split, order_id, customer_id, day_number, products):
        quantities = [float(position) for position in range(1, len(products) + 1)]
        return (
            split,
            order_id,
            customer_id,
            "E1",
            "R1",
            day(day_number),
            products,
            quantities,
        )

    sample_fields = (
        "sample_id",
        "split",
        "customer_id",
        "seq_no",
        "route_id",
        "target_products",
        "target_quantities",
    )
    tables = {
        "order_lines": make_raw_lines(
            spark,
            [
                dict(zip(LINE_FIELDS, line.split(",")))
                for line in LINES.splitlines()[1:]
            ],
        ),
        "stored_orders": make_df(
            [make_order_row(*order) for order in ORDERS], ORDER_SCHEMA
        ),
        "stored_sequences": create_small_df(
            spark,
            [
                dict(zip(sample_fields, row)) | COMMON_SEQUENCE_FIELDS
                for row in SEQUENCES
            ],
            load(spark, tiny_data, "stored_sequences").schema.toDDL(),
        ),
        "model_scores": make_df(
            SCORES,
            "sample_id long, model_name string, logits array<float>, pred_num_skus float, pred_total_qty float, "
            "pred_days float",
        ),
        "product_vocab": make_vocabulary(spark, *"ABCDEFGHIJ").table,
        "scaler_state": make_df(
            [("num_skus", 1, 2), ("total_qty", 4, 0.5)],
            "measure_name string, mean_value double, std_value double",
        ),
        "network_weights": make_df(
            [("embedding", row_no, [row_no, min(row_no, 1)]) for row_no in range(12)],
            "layer_name string, row_no int, weights array<float>",
        ),
        "lineitem": make_df(
            LINE_ITEMS,
            "l_orderkey long, l_linenumber int, l_partkey long, l_quantity double",
        ),
        "orders": make_df(
            [
                (key, None if key == 13 else 7, day(max(key, 10)))
                for key in range(9, 18)
            ],
            "o_orderkey long, o_custkey long, o_orderdate date",
        ),
        "part": make_df(
            [(1, "B1", "TIN"), (2, None, "TIN")],
            "p_partkey long, p_brand string, p_type string",
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, df in tables.items():
        write_parquet(df.coalesce(1), data_dir / f"{table_name}.parquet")
    return str(data_dir)


BASELINE_LOGSUMEXP = math.log(math.exp(14) + math.exp(9) + math.exp(1) + 9)
MODEL_LOGSUMEXP = math.log(sum(math.exp(-idx) for idx in range(12)))

# Maps each query to (filter condition, space-separated columns to drop, expected rows).
CASES = {
    orders.sku_mismatch_orders: (
        "true",
        "employee_id route_id order_date",
        [
            ("train", "O1", "C1", 2, 1, 1, "lines_extra"),
            ("train", "O2", "C1", 1, 0, 1, "undeclared"),
            ("train", "O3", "C1", 1, 2, -1, "lines_missing"),
            ("val", "O3", "C1", 1, 2, -1, "lines_missing"),
        ],
    ),
    orders.fragmented_order_ids: (
        "true",
        "",
        [("O2", 2, 2, 1, 2, 2, 1, 1), ("O3", 2, 2, 2, 1, 1, 1, 1)],
    ),
    orders.history_length_sweep: (
        "n_eligible > 0 OR history_len >= 20",
        "",
        [
            ("train", 1, 1, 2, 0.5),
            ("train", 2, 1, 1, 0.5),
            *((split, 20, 0, 0, 0) for split in ("train", "val", "test")),
        ],
    ),
    orders.dataset_summary: (
        "true",
        "",
        [("train", 31, 2, 1, 1, 1, 6), ("val", 1, 1, 0, 0, 0, 6)],
    ),
    orders.truncation_loss: (
        "true",
        "",
        [
            ("train", 31, 42, 1, 2, 11 + 12, 23 / (78 + 30), 270 / 310),
            ("val", 1, 1, 0, 0, 0, 0, 0.9),
        ],
    ),
    orders.scaler_drift: (
        "true",
        "",
        [
            (day(1), "num_skus", 5, (1.4 - 1) / 2, math.sqrt(0.3) / 2),
            (day(1), "total_qty", 5, (5 - 4) / 0.5, math.sqrt(4.5) / 0.5),
            (day(32), "num_skus", 1, 0.5, None),
            (day(32), "total_qty", 1, -4, None),
        ],
    ),
    sequences.eligible_customers: (
        "true",
        "",
        [("train", "C1", 16, 1, day(1), day(29))],
    ),
    sequences.order_gaps: (
        "order_id NOT IN ('again', 'other') OR order_no = 15",
        "split customer_id employee_id route_id order_date",
        [
            ("O10", 0, None, 0, 0),
            ("O9", 1, 0, 2, math.log(3)),
            ("again", 15, 2, None, None),
            ("last", 0, None, None, None),
        ],
    ),
    sequences.warehouse_order_sequences: (
        "true",
        "",
        [
            (
                *(
                    "train",
                    "7",
                    0,
                    [["UNKNOWN", "B1/TIN"], ["B1/TIN"], ["B1/TIN"]],
                    [[2, 1], [3], [3]],
                    [0, 0, 0],
                ),
                [(num_skus - 1.2) / math.sqrt(0.2) for num_skus in (2, 1, 1)],
                *(
                    [0, 0, math.log(2)],
                    ["B1/TIN"],
                    [3],
                    0,
                    -0.2 / math.sqrt(0.2),
                    math.log(2),
                    day(11),
                    day(12),
                ),
            )
        ],
    ),
    samples.vocabulary_coverage: (
        "true",
        "",
        [(day(1), 8, 1, 3, 2, 0.5), (day(32), 2, 0, 0, 0, 1)],
    ),
    samples.sample_metadata: (
        "split = 'val'",
        "split employee_id",
        [
            (1, 2, "C1", "R1", day(1), day(4)),
            (2, 1, "C1", "R1", day(1), day(4)),
            (3, 0, "B1", "R2", day(1), day(4)),
        ],
    ),
    samples.batch_evaluation_samples: (
        "true",
        "",
        [
            ("val", 0, 3, [3, 2, 1], [1, 11, 2]),
            ("test", 0, 128, [*range(500, 372, -1)], [3] * 128),
            ("test", 1, 2, [372, 371], [3, 3]),
        ],
    ),
    samples.label_distribution: (
        "split != 'train'",
        "split",
        [
            (1, "<UNK>", 1, 1 / 3),
            (2, "A", 1, 1 / 3),
            (11, "J", 1, 1 / 3),
            (3, "B", 130, 1),
        ],
    ),
    samples.history_product_weights: (
        "sample_id = 1",
        "sample_id",
        [
            *((step, [2], [0.1], step) for step in range(14)),
            (14, [1, 3], [0.1, 0.9], 14),
        ],
    ),
    samples.pooled_basket_embeddings: (
        "order_id LIKE 'O%'",
        "split customer_id employee_id route_id order_date",
        [("O10", [(2 + 2 + 1 + 7 * 3) / 10, 1]), ("O9", [0.2, 0.1])],
    ),
    evaluation.hit_rate_by_product: (
        "model_name = 'low'",
        "model_name",
        [
            *(
                (idx, code, 0, 3, 0, None, 0)
                for idx, code in [(0, "<PAD>"), (3, "B"), (4, "C")]
            ),
            *((idx, code, 1, 3, 1, 1, 1 / 3) for idx, code in [(1, "<UNK>"), (2, "A")]),
            (11, "J", 1, 0, 0, 0, None),
        ],
    ),
    evaluation.forecast_error_by_route: (
        "true",
        "",
        [
            ("low", "R1", 2, 0.5, 2, 3, 0.5),
            ("low", "R2", 1, 1, 4, 3, 1),
            ("up", "R1", 2, 0.5, 3, math.exp(3) - 4, 0.5),
        ],
    ),
    evaluation.compare_models: (
        "true",
        "",
        [
            (
                "val",
                "low",
                "up",
                2,
                0,
                1,
                1,
                5 * (MODEL_LOGSUMEXP + 6.5) + 2 * 1.5 + 0.25 + 0.5 * 9,
                5 * (MODEL_LOGSUMEXP + 4.5),
            )
        ],
    ),
    evaluation.lookup_missed_samples: (
        "true",
        "",
        [
            (
                *(4, "train", "C1", 1, 12),
                *(
                    [[2] + [0] * 9] * 14 + [[3] * 9 + [1]],
                    [[1] + [0] * 9] * 14 + [[1] * 10],
                ),
                *(
                    [*range(15)],
                    [2] * 15,
                    [0] + [1] * 14,
                    [11] + [0] * 9,
                    [1] + [0] * 9,
                    4,
                    0,
                    3,
                    11,
                ),
            )
        ],
    ),
    evaluation.history_baseline_report: (
        "true",
        "",
        [
            (
                split,
                count,
                BASELINE_LOGSUMEXP - label_logit,
                2.5,
                4,
                4,
                5 * (BASELINE_LOGSUMEXP - label_logit) + 5 + 4 + 2,
                hit_rate,
                hit_rate,
            )
            for split, count, label_logit, hit_rate in [
                ("train", 1, 0, 0),
                ("val", 3, (14 + 1) / 3, 2 / 3),
                ("test", 130, 9, 1),
            ]
        ],
    ),
}


def approx_if_numeric(value):
    if isinstance(value, list | tuple):
        return [approx_if_numeric(item) for item in value]
    return pytest.approx(value, abs=1e-6) if isinstance(value, int | float) else value


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(spark, folder, query):
    condition, drop_columns, expected = CASES[query]
    actual = (
        query(spark, folder).filter(condition).drop(*drop_columns.split()).collect()
    )
    assert sorted(map(list, actual)) == approx_if_numeric(sorted(expected))
