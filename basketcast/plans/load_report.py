"""Load report built from metrics observed while writing the orders, which avoids extra scans."""

import logging
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_distinct, struct

from basketcast.columns import TEST, TRAIN, VAL
from basketcast.functions.parsing import null_if_missing
from basketcast.operators.cleaning import clean_lines, cleaning_audit, log_audit
from basketcast.operators.orders import (
    order_profile,
    order_profile_metrics,
    aggregate_orders,
)
from basketcast.operators.splitting import RawLineSplitter
from basketcast.session import create_small_df
from basketcast.settings import DataSettings

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "split string, first_date date, last_date date, n_lines bigint, n_customers bigint, n_orders bigint, "
    "mean_num_skus double, mean_declared_skus double, mean_total_qty double, sku_mismatch boolean, "
    "n_loaded bigint, n_bad_date bigint, n_bad_quantity bigint, n_kept bigint, quantity_sum double, "
    "declared_skus_sum double"
)


class ObservedLoad:
    """Pipeline from raw lines to split orders that observes metrics on the parsed lines and the aggregated orders."""

    def __init__(self, raw_lines: DataFrame, settings: DataSettings):
        self._raw = raw_lines
        self._split = RawLineSplitter(raw_lines, settings)
        self._audit = Observation()
        self._profile = Observation()

    def orders(self) -> DataFrame:
        """Return the orders with observations attached. Write the result exactly once."""
        orders = aggregate_orders(
            clean_lines(self._raw, self._audit).withColumn("split", self._split.column)
        )
        profiles = [
            struct(*order_profile_metrics(col("split") == split)).alias(split)
            for split in (TRAIN, VAL, TEST)
        ]
        return orders.observe(self._profile, *profiles)

    def report(self, written_orders: DataFrame) -> DataFrame:
        """Log and return one row per split, each including the audit of all lines. Call after writing the orders.

        The metrics match those of ``split_profile``, ``order_profile`` and ``cleaning_audit``.
        """
        profiles = {
            split: metrics.asDict() for split, metrics in self._profile.get.items()
        }
        audit = self._checked_audit(
            any(metrics["n_orders"] for metrics in profiles.values())
        )
        customer_counts = self._count_customers(written_orders)
        log_audit(audit)
        rows = [span | profiles[span["split"]] | audit for span in self._split.spans()]
        for row in rows:
            row["n_customers"] = customer_counts[row["split"]]
            log.info(
                "%(split)s: %(first_date)s to %(last_date)s, %(n_lines)d lines, %(n_customers)d customers",
                row,
            )
            _log_order_profile(row)
        return create_small_df(
            written_orders.sparkSession, rows, REPORT_SCHEMA
        ).coalesce(1)

    def _checked_audit(self, has_orders: bool) -> dict[str, Any]:
        """Return the observed audit metrics, recomputing them in a separate scan only if they are unreliable.

        Lines are observed before a shuffle, so they are double-counted if tasks are rerun after an executor is lost.
        Comparing with the splitter's exact line count detects this. Spark also discards metrics observed upstream of
        an empty shuffle.
        """
        if has_orders and self._audit.get["n_loaded"] == self._split.n_loaded:
            return self._audit.get
        return cleaning_audit(self._raw).first().asDict()

    def _count_customers(self, written_orders: DataFrame) -> dict[str, int]:
        """Count distinct customers per split from the orders and the few lines without an order ID.

        This needs a separate query because observations do not support distinct aggregates.
        """
        orphan_lines = clean_lines(
            self._raw.filter(null_if_missing(col("order_id")).isNull())
        )
        customers = written_orders.select("split", "customer_id").union(
            orphan_lines.select(self._split.column, "customer_id")
        )
        return dict(
            customers.groupBy("split").agg(count_distinct("customer_id")).collect()
        )


def report_orders(orders: DataFrame) -> DataFrame:
    """Log and return the order profile, warning if the actual and declared line counts differ."""
    profile = order_profile(orders)
    arrow_profile = profile.toArrow()
    for split in arrow_profile.to_pylist():
        _log_order_profile(split)
    return orders.sparkSession.createDataFrame(arrow_profile, profile.schema)


def _log_order_profile(split: dict[str, Any]) -> None:
    if split["n_orders"]:
        log.info(
            "%(split)s: %(n_orders)d orders of %(mean_num_skus).2f lines and %(mean_total_qty).2f units",
            split,
        )
    if split["sku_mismatch"]:
        log.warning(
            "%(split)s: orders have %(mean_num_skus).2f lines but declare %(mean_declared_skus).2f",
            split,
        )
