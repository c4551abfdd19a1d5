"""Exact chronological train/val/test split of order lines, ordered by ``order_date`` and then ``line_seq``.

No global sort is needed. Daily line counts (at most one row per calendar day) identify the two days
that contain the split boundaries. Only the keys on those days are ranked. Each line is then compared
with the two boundary keys, so assigning the split requires no shuffle.
"""

import datetime
import functools
import itertools
import math
import operator
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, to_json, when

from basketcast.columns import TEST, TRAIN, VAL, require_columns
from basketcast.functions.constants import json_constant
from basketcast.functions.parsing import date_string_variants
from basketcast.operators.cleaning import clean_lines, count_by_day
from basketcast.operators.windows import with_row_position
from basketcast.session import create_small_df
from basketcast.settings import DATA_DEFAULTS, DataSettings

# A position in the sorted lines: a date and a zero-based offset within that date's lines.
SplitBoundary = tuple[datetime.date, int]


def split_by_time(
    lines: DataFrame, settings: DataSettings = DATA_DEFAULTS
) -> DataFrame:
    """Add a ``split`` column to cleaned lines. ``line_seq`` may be any unique, orderable value."""
    require_columns(lines, ["order_date", "line_seq"], "order lines")
    lines_per_day = dict(lines.groupBy("order_date").count().collect())
    return lines.withColumn(
        "split",
        _split(_find_split_boundaries(lines_per_day, settings), lines, lines_per_day),
    )


class RawLineSplitter:
    """Computes the split for raw lines from one column-pruned scan and the two boundary days, without cleaning every line."""

    def __init__(self, raw_lines: DataFrame, settings: DataSettings = DATA_DEFAULTS):
        self._raw, self._settings = raw_lines, settings
        daily_counts = count_by_day(raw_lines).collect()
        self.n_loaded = sum(row.n_loaded for row in daily_counts)
        self.lines_per_day = {
            row.order_date: row.n_kept for row in daily_counts if row.n_kept
        }

    @functools.cached_property
    def column(self) -> Column:
        """The expression that assigns a cleaned line to its split."""
        require_columns(self._raw, ["line_seq"], "order lines")
        boundaries = _find_split_boundaries(self.lines_per_day, self._settings)
        # Filter on the raw date strings so the predicate is pushed down and the scan skips most of the table.
        is_boundary_day = col("order_date").isin(
            [
                text
                for boundary in boundaries
                if boundary
                for text in date_string_variants(boundary[0])
            ]
        )
        return _split(
            boundaries,
            clean_lines(self._raw.filter(is_boundary_day)),
            self.lines_per_day,
        )

    def spans(self) -> list[dict[str, Any]]:
        """Return ``split``, ``first_date``, ``last_date`` and ``n_lines`` for each non-empty split."""
        n_lines = sum(self.lines_per_day.values())
        position_ranges = itertools.pairwise(
            math.floor(share * n_lines) for share in (0, *self._settings.split_ends, 1)
        )
        return [
            {
                "split": split,
                "first_date": _locate_position(start, self.lines_per_day)[0],
                "last_date": _locate_position(end - 1, self.lines_per_day)[0],
                "n_lines": end - start,
            }
            for split, (start, end) in zip((TRAIN, VAL, TEST), position_ranges)
            if start < end
        ]


def clean_and_split(
    raw_lines: DataFrame, settings: DataSettings = DATA_DEFAULTS
) -> DataFrame:
    """Compute ``split_by_time(clean_lines(raw_lines))`` without two extra cleaning passes to find the boundaries."""
    return clean_lines(raw_lines).withColumn(
        "split", RawLineSplitter(raw_lines, settings).column
    )


def find_split_end_dates(
    raw_lines: DataFrame, settings: DataSettings = DATA_DEFAULTS
) -> DataFrame:
    """Return the dates on which the cumulative train and val shares are reached, using one column-pruned scan."""
    lines_per_day = RawLineSplitter(raw_lines, settings).lines_per_day
    n_lines = sum(lines_per_day.values())
    end_date_rows = [
        {
            "split": split,
            "line_share": float(share),
            "n_lines": n_lines,
            "last_date": last_position[0],
        }
        for split, share in zip((TRAIN, VAL), settings.split_ends)
        if (
            last_position := _locate_position(
                math.ceil(share * n_lines) - 1, lines_per_day
            )
        )
    ]
    return create_small_df(
        raw_lines.sparkSession,
        end_date_rows,
        "split string, line_share double, n_lines bigint, last_date date",
    )


def split_profile(lines: DataFrame) -> DataFrame:
    """Return the date range, line count and distinct customer count of each split."""
    return lines.groupBy("split").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count("*").alias("n_lines"),
        count_distinct("customer_id").alias("n_customers"),
    )


def _find_split_boundaries(
    lines_per_day: Mapping[datetime.date, int], settings: DataSettings
) -> list[SplitBoundary | None]:
    """Return the start positions of the val and test splits."""
    n_lines = sum(lines_per_day.values())
    return [
        _locate_position(math.floor(share * n_lines), lines_per_day)
        for share in settings.split_ends
    ]


def _split(
    boundaries: list[SplitBoundary | None],
    lines: DataFrame,
    lines_per_day: Mapping[datetime.date, int],
) -> Column:
    """Build the expression that assigns a line to its split. ``lines`` must include all lines from the boundary days."""
    boundary_keys = _find_boundary_keys(
        lines, {boundary for boundary in boundaries if boundary}, lines_per_day
    )

    def is_before(boundary: SplitBoundary | None) -> Column:
        if boundary is None:
            return lit(True)
        day = col("order_date")
        boundary_day = _date_literal(boundary[0])
        return (day < boundary_day) | (
            (day == boundary_day) & (col("line_seq") < boundary_keys[boundary])
        )

    return (
        when(is_before(boundaries[0]), TRAIN)
        .when(is_before(boundaries[1]), VAL)
        .otherwise(TEST)
    )


def _date_literal(day: datetime.date) -> Column:
    return lit(day.isoformat()).cast("date")


def _locate_position(
    position: int, lines_per_day: Mapping[datetime.date, int]
) -> SplitBoundary | None:
    """Convert a global line position to a (date, offset) pair, or return None if it is past the last line."""
    for day, count in sorted(lines_per_day.items()):
        if position < count:
            return day, position
        position -= count
    return None


def _find_boundary_keys(
    lines: DataFrame,
    boundaries: set[SplitBoundary],
    lines_per_day: Mapping[datetime.date, int],
) -> dict[SplitBoundary, Column]:
    """Return the ``line_seq`` at each boundary as a constant column."""
    if not boundaries:
        return {}
    boundary_days = {day for day, _ in boundaries}
    keys = lines.filter(
        col("order_date").isin(*map(_date_literal, boundary_days))
    ).select("order_date", "line_seq")
    ranked = with_row_position(
        keys,
        ["order_date"],
        ["line_seq"],
        "position",
        max(lines_per_day[day] for day in boundary_days),
    )
    conditions = [
        (col("order_date") == _date_literal(day)) & (col("position") == position)
        for day, position in boundaries
    ]
    boundary_rows = ranked.filter(functools.reduce(operator.or_, conditions))
    key_schema = keys.select("line_seq").schema
    return {
        (day, position): json_constant(key_json, key_schema)["line_seq"]
        for day, position, key_json in boundary_rows.select(
            "order_date", "position", to_json(struct("line_seq"))
        ).collect()
    }
