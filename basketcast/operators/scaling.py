"""Z-score standardization of an order's line count and total quantity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
)

from basketcast.columns import MEASURES, TRAIN
from basketcast.functions.days import month_start

# Prevents division by zero when all orders have the same size.
EPSILON = 1e-8


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the mean and standard deviation of each measure."""

    statistics: dict[str, tuple[float, float]]

    @classmethod
    def unfitted(cls) -> "Scaler":
        """Return an identity scaler (mean 0, standard deviation 1)."""
        return cls(dict.fromkeys(MEASURES, (0.0, 1.0)))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler from a table with one row of ``mean_value`` and ``std_value`` per ``measure_name``."""
        rows = table.filter(col("measure_name").isin(*MEASURES)).take(len(MEASURES) + 1)
        if sorted(row.measure_name for row in rows) != sorted(MEASURES):
            raise ValueError(
                f"a scaler needs exactly one row for each of {', '.join(MEASURES)}"
            )
        return cls({row.measure_name: (row.mean_value, row.std_value) for row in rows})

    def scale(self, measure: str, value: Column) -> Column:
        """Convert a value of the given measure to a z-score."""
        mean, std = self.statistics[measure]
        return (value - mean) / (std + EPSILON)

    def unscale(self, measure: str, z_score: Column) -> Column:
        """Convert a z-score back to the measure's original unit."""
        mean, std = self.statistics[measure]
        return z_score.cast("double") * std + mean


def fit_scaler(orders: DataFrame) -> DataFrame:
    """Compute the scaler table from the train orders' measures. An undefined mean defaults to 0, an undefined std to 1."""
    statistics = [
        struct(
            lit(measure).alias("measure_name"),
            count("*").alias("n_orders"),
            coalesce(avg(measure), lit(0.0)).alias("mean_value"),
            coalesce(stddev_samp(measure), lit(1.0)).alias("std_value"),
        )
        for measure in MEASURES
    ]
    return (
        orders.filter(col("split") == TRAIN)
        .agg(array(*statistics).alias("rows"))
        .select(inline("rows"))
    )


def scale_orders(orders: DataFrame, scaler: Scaler) -> DataFrame:
    """Add ``num_skus_scaled`` and ``total_qty_scaled`` to orders that have basket measures."""
    return orders.withColumns(
        {f"{name}_scaled": scaler.scale(name, col(name)) for name in MEASURES}
    )


def compute_scaler_drift(orders: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the monthly mean and standard deviation of each scaled measure. Refit if they drift far from 0 and 1."""
    z_scores = [scaler.scale(name, col(name)).alias(name) for name in MEASURES]
    return (
        orders.select(month_start("order_date").alias("month_start"), *z_scores)
        .unpivot("month_start", list(MEASURES), "measure_name", "score")
        .groupBy("month_start", "measure_name")
        .agg(
            count("*").alias("n_orders"),
            avg("score").alias("scaled_mean"),
            stddev_samp("score").alias("scaled_std"),
        )
    )
