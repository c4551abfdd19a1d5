"""Tests that the chronological split is exact, even when the data is skewed towards a single date."""

import random

import pytest

from basketcast import DataSettings
from basketcast.operators.cleaning import clean_lines
from basketcast.operators.splitting import clean_and_split, split_by_time
from tests.support import make_raw_lines


@pytest.mark.parametrize(
    ("n_lines", "shares", "sizes"),
    [
        (0, (0.6, 0.2), (0, 0, 0)),
        (1, (0.6, 0.2), (0, 0, 1)),
        (4, (0.6, 0.2), (2, 1, 1)),
        (303, (0.6, 0.2), (181, 61, 61)),
        (100, (0.7, 0.1), (70, 10, 20)),
        (10, (0.5, 0.5), (5, 5, 0)),
        (10, (1.0, 0.0), (10, 0, 0)),
    ],
)
def test_splits_are_assigned_in_chronological_order(
    spark, set_limits, n_lines, shares, sizes
):
    set_limits(minSliceRows=100)
    rng = random.Random(n_lines)
    days = [rng.choice([5, 5, 5, rng.randrange(1, 10)]) for _ in range(n_lines)]
    rows = [
        {
            "order_date": rng.choice(["{}/1/2025", "0{}/1/2025", "0{}/01/2025"]).format(
                day
            )
        }
        for day in days
    ]
    raw_df = make_raw_lines(
        spark, [*rows, {"order_date": "5/1/2025", "quantity": "0"}]
    ).repartition(3)

    sorted_line_seqs = sorted(
        range(1, n_lines + 1), key=lambda seq: (days[seq - 1], seq)
    )
    expected = dict(
        zip(
            sorted_line_seqs,
            ["train"] * sizes[0] + ["val"] * sizes[1] + ["test"] * sizes[2],
            strict=True,
        )
    )
    settings = DataSettings(*shares)
    for lines_df in (
        clean_and_split(raw_df, settings),
        split_by_time(clean_lines(raw_df), settings),
    ):
        assert dict(lines_df.select("line_seq", "split").collect()) == expected


@pytest.mark.parametrize(
    "settings", [{"train_share": 0.9}, {"val_share": -0.1}, {"history_len": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must"):
        DataSettings(**settings)
