"""The product vocabulary, which maps each ``product_code`` known to a model to a contiguous ``product_no``."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType

from basketcast.columns import (
    PAD_CODE,
    TRAIN,
    UNKNOWN,
    UNLISTED_CODE,
    UNLISTED_NO,
    require_columns,
)
from basketcast.functions.baskets import as_basket
from basketcast.functions.days import month_start
from basketcast.operators.lookup import Lookup
from basketcast.operators.sequences import HISTORY_LEN
from basketcast.operators.windows import with_row_position
from basketcast.session import materialize


class Vocabulary:
    """Encodes and decodes product codes in scalar, basket (array) and history (nested array) columns."""

    def __init__(self, table: DataFrame):
        require_columns(table, ["product_code", "product_no"], "vocabulary entries")
        self.table = table.select("product_code", "product_no")

    @property
    def size(self) -> int:
        """The number of entries, including the two reserved tokens."""
        return self._numbers.size

    def encode(self, df: DataFrame, **targets: Column) -> DataFrame:
        """Set each target column to the product numbers of the given codes. Out-of-vocabulary codes map to 1."""
        return self._numbers.apply(df, **targets)

    def decode(self, df: DataFrame, **targets: Column) -> DataFrame:
        """Set each target column to the product codes of the given numbers. Out-of-vocabulary numbers map to '<UNK>'."""
        return self._codes.apply(df, **targets)

    @functools.cached_property
    def _numbers(self) -> Lookup:
        return Lookup(self.table, "product_code", "product_no", lit(UNLISTED_NO))

    @functools.cached_property
    def _codes(self) -> Lookup:
        return Lookup(self.table, "product_no", "product_code", lit(UNLISTED_CODE))


def extract_sequence_codes(sequences: DataFrame) -> DataFrame:
    """Return the distinct codes in the train sequences' history and target baskets. Scalars count as single-line baskets."""
    step_field, target_field = sequences.select(
        get("hist_products", 0), "target_products"
    ).schema
    history_codes = (
        flatten("hist_products")
        if isinstance(step_field.dataType, ArrayType)
        else col("hist_products")
    )
    codes = array_union(
        history_codes, as_basket(col("target_products"), target_field.dataType)
    )
    return (
        sequences.filter(col("split") == TRAIN)
        .select(explode(codes).alias("product_code"))
        .distinct()
    )


def extract_order_codes(orders: DataFrame, history_len: int = HISTORY_LEN) -> DataFrame:
    """Return the same codes as ``extract_sequence_codes`` from orders, reading each basket once instead of once per window."""
    lines = orders.filter(col("split") == TRAIN).select(
        "customer_id", posexplode("products")
    )
    # Count orders by their first line (pos 0). Aggregating first limits each window partition to one row per product.
    customer_products = lines.groupBy(
        "customer_id", col("col").alias("product_code")
    ).agg(count_if(col("pos") == 0).alias("n_opened"))
    with_order_counts = customer_products.withColumn(
        "n_orders", F.sum("n_opened").over(Window.partitionBy("customer_id"))
    )
    return (
        with_order_counts.filter(col("n_orders") > history_len)
        .select("product_code")
        .distinct()
    )


def filter_valid_codes(codes: DataFrame) -> DataFrame:
    """Filter out 'UNKNOWN' and the reserved tokens."""
    return codes.filter(~col("product_code").isin(UNKNOWN, PAD_CODE, UNLISTED_CODE))


def fit_vocabulary(codes: DataFrame) -> DataFrame:
    """Build a vocabulary of the two reserved tokens followed by the distinct ``codes``, numbered from 2 in code point order."""
    return _reserved_entries(codes.sparkSession).unionByName(
        _assign_product_numbers(filter_valid_codes(codes), UNLISTED_NO + 1)
    )


def extend_vocabulary(vocabulary: DataFrame, codes: DataFrame) -> DataFrame:
    """Append unseen ``codes`` with the next available numbers and flag them as ``is_new``. Existing entries are unchanged."""
    existing_entries = vocabulary.select("product_code", "product_no")
    next_no = existing_entries.agg(
        coalesce(F.max("product_no"), lit(UNLISTED_NO)) + 1
    ).first()[0]
    new_entries = _assign_product_numbers(
        filter_valid_codes(codes).join(existing_entries, "product_code", "left_anti"),
        next_no,
    )
    return existing_entries.withColumn("is_new", lit(False)).unionByName(
        new_entries.withColumn("is_new", lit(True))
    )


def vocabulary_coverage(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return monthly counts of cleaned lines with a missing or out-of-vocabulary product, and the share of lines covered."""
    vocabulary_codes = vocabulary.select("product_code", lit(True).alias("listed"))
    is_missing = col("product_code") == UNKNOWN
    is_out_of_vocabulary = ~is_missing & col("listed").isNull()
    return (
        lines.groupBy(month_start("order_date").alias("month_start"), "product_code")
        .count()
        .join(vocabulary_codes, "product_code", "left")
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum(when(is_missing, col("count")).otherwise(0)).alias("n_missing"),
            F.sum(when(is_out_of_vocabulary, col("count")).otherwise(0)).alias(
                "n_unlisted"
            ),
            count_if(is_out_of_vocabulary).alias("n_unlisted_codes"),
        )
        .withColumn(
            "covered_share", expr("(n_lines - n_missing - n_unlisted) / n_lines")
        )
    )


def _reserved_entries(spark: SparkSession) -> DataFrame:
    code = when(col("id") == UNLISTED_NO, UNLISTED_CODE).otherwise(PAD_CODE)
    return spark.range(2, numPartitions=1).select(
        code.alias("product_code"), col("id").alias("product_no")
    )


def _assign_product_numbers(codes: DataFrame, first_no: int) -> DataFrame:
    numbered = with_row_position(
        materialize(codes, "codes"), [], ["product_code"], "product_no"
    )
    return numbered.select(
        "product_code", (col("product_no") + first_no).alias("product_no")
    )
