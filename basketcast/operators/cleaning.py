"""Parse and clean raw, all-string order lines, and audit the rows that are dropped."""

import functools
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from basketcast.columns import LINE_FIELDS, TEXT_FIELDS, UNKNOWN, require_columns
from basketcast.functions.parsing import (
    clean_text,
    null_if_missing,
    null_if_out_of_range,
    parse_date,
    parse_number,
)
from basketcast.operators.projection import with_column_evaluated_once

log = logging.getLogger(__name__)

# Columns that identify a line's source. They pass through cleaning when present.
PROVENANCE_COLUMNS = ("line_seq", "file_id", "record_no")


def select_required(raw_df: DataFrame) -> DataFrame:
    """Keep the provenance and the 13 required columns; fail if one of those is missing."""
    require_columns(raw_df, LINE_FIELDS, "order lines")
    return raw_df.select(
        *(name for name in PROVENANCE_COLUMNS if name in raw_df.columns), *LINE_FIELDS
    )


def clean_lines(raw_df: DataFrame, audit: Observation | None = None) -> DataFrame:
    """Return typed, cleaned lines that have a valid date and a positive quantity. Duplicates are kept.

    If given, ``audit`` collects the ``cleaning_audit`` metrics during the first action on the result.
    """
    parsed_df = _with_parsed_fields(select_required(raw_df))
    observed_df = (
        parsed_df if audit is None else parsed_df.observe(audit, *_audit_metrics())
    )
    return (
        observed_df.filter(_is_valid_line())
        .withColumns(_cleaned_fields())
        .drop("_day", "_amount", "_declared")
    )


def with_audit_metrics(raw_df: DataFrame, audit: Observation) -> DataFrame:
    """Return the raw lines unchanged; ``audit`` collects the ``cleaning_audit`` metrics during the first action."""
    return (
        _with_parsed_fields(raw_df)
        .observe(audit, *_audit_metrics())
        .select(*raw_df.columns)
    )


def log_audit(metrics: Mapping[str, float]) -> None:
    """Log the loaded and kept line counts and both control totals."""
    totals = (
        metrics[name]
        for name in ("n_loaded", "n_kept", "quantity_sum", "declared_skus_sum")
    )
    log.info(
        "%d lines loaded, %d kept; quantities add up to %.2f and declared line counts to %.2f",
        *totals
    )


def find_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw lines excluded from orders, with all their columns and the first failed check as ``reason``."""
    require_columns(raw_df, LINE_FIELDS, "order lines")
    reason = (
        when(col("_day").isNull(), "bad_date")
        .when(~_is_valid_line(), "bad_quantity")
        .when(null_if_missing(col("order_id")).isNull(), "no_order_id")
    )
    flagged_df = _with_parsed_date_and_quantity(raw_df).withColumn("reason", reason)
    return flagged_df.filter(col("reason").isNotNull()).drop("_day", "_amount")


def count_by_day(raw_df: DataFrame) -> DataFrame:
    """Count ``n_loaded`` and ``n_kept`` per order date, parsing each distinct raw date and quantity pair only once."""
    raw_counts_df = select_required(raw_df).groupBy("order_date", "quantity").count()
    by_day = _with_parsed_date_and_quantity(raw_counts_df).groupBy(
        col("_day").alias("order_date")
    )
    return by_day.agg(
        F.sum("count").alias("n_loaded"),
        _count_lines_where(_is_valid_line()).alias("n_kept"),
    )


def daily_audit(raw_df: DataFrame) -> DataFrame:
    """Compute counts and control totals per order date; lines with an invalid date are grouped under null.

    The valid date range limits the result to about 214,000 rows. Also supports streaming DataFrames.
    """
    no_order_id = null_if_missing(col("order_id")).isNull()
    return (
        _with_parsed_date_and_quantity(select_required(raw_df))
        .groupBy(col("_day").alias("order_date"))
        .agg(
            count("*").alias("n_loaded"),
            count_if(_is_valid_line()).alias("n_kept"),
            count_if(_is_valid_line() & no_order_id).alias("n_no_order_id"),
            F.sum(when(_is_valid_line(), col("_amount")).otherwise(0.0)).alias(
                "kept_qty"
            ),
        )
    )


def cleaning_audit(raw_df: DataFrame) -> DataFrame:
    """Return one row of loaded, dropped and kept line counts, plus both numeric columns' totals before filtering."""
    return _with_parsed_fields(select_required(raw_df)).agg(*_audit_metrics())


def unknown_value_profile(raw_df: DataFrame) -> DataFrame:
    """Count the 'UNKNOWN', stripped and distinct values in each text column of the valid lines."""
    # Group by raw value first so that each is cleaned only once, however often it occurs.
    by_raw_value = (
        _filter_valid_lines(raw_df)
        .unpivot([], list(TEXT_FIELDS), "column_name", "raw")
        .groupBy("column_name", "raw")
    )
    zero_counts_df = raw_df.sparkSession.range(1).select(
        explode(lit(list(TEXT_FIELDS))).alias("column_name"), lit(0).alias("count")
    )
    is_known = col("value") != UNKNOWN
    return (
        by_raw_value.count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumn("value", clean_text(col("raw")))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_lines"),
            _count_lines_where(~is_known).alias("n_unknown"),
            _count_lines_where(is_known & (col("value") != col("raw"))).alias(
                "n_stripped"
            ),
            count_distinct(when(is_known, col("value"))).alias("n_distinct"),
        )
    )


def _count_lines_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _with_parsed_date_and_quantity(raw_df: DataFrame) -> DataFrame:
    """Add the parsed date as ``_day`` and the parsed quantity as ``_amount``."""
    with_date_df = with_column_evaluated_once(
        raw_df, "_day", parse_date(col("order_date"))
    )
    parsed_df = with_column_evaluated_once(
        with_date_df, "_amount", parse_number(col("quantity"))
    )
    return parsed_df.withColumn("_day", null_if_out_of_range(col("_day")))


def _with_parsed_fields(raw_df: DataFrame) -> DataFrame:
    """Add ``_day``, ``_amount`` and the parsed declared line count as ``_declared``."""
    return _with_parsed_date_and_quantity(raw_df).withColumn(
        "_declared", parse_number(col("declared_skus"))
    )


def _audit_metrics() -> list[Column]:
    has_valid_date = col("_day").isNotNull()
    return [
        count("*").alias("n_loaded"),
        count_if(~has_valid_date).alias("n_bad_date"),
        count_if(has_valid_date & ~_is_valid_line()).alias("n_bad_quantity"),
        count_if(_is_valid_line()).alias("n_kept"),
        coalesce(F.sum("_amount"), lit(0.0)).alias("quantity_sum"),
        coalesce(F.sum("_declared"), lit(0.0)).alias("declared_skus_sum"),
    ]


def _is_valid_line() -> Column:
    return col("_day").isNotNull() & (col("_amount") > 0)


def _filter_valid_lines(raw_df: DataFrame) -> DataFrame:
    return _with_parsed_date_and_quantity(select_required(raw_df)).filter(
        _is_valid_line()
    )


@functools.cache
def _cleaned_fields() -> dict[str, Column]:
    typed_columns = {
        "order_date": col("_day"),
        "quantity": col("_amount"),
        "declared_skus": col("_declared"),
        **{name: clean_text(col(name)) for name in TEXT_FIELDS},
    }
    return typed_columns | {
        name: null_if_missing(col(name))
        for name in LINE_FIELDS
        if name not in typed_columns
    }
