"""Rank and evaluate long-format predictions (one row per sample and product) for a catalogue of any size.

Score rows are packed into arrays map-side, then shuffled into pages of consecutive product numbers and deduplicated.
Each page is reduced to a partial aggregate: its count, top products, log-sum-exp, and how many of its products
outrank the label. Only pages without the label are shuffled again, to join with the label's score. The partial
aggregates are merged in a tree aggregation, so no row or task ever holds the scores of a whole catalogue.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    collect_list,
    collect_set,
    exp,
    first,
    flatten,
    get,
    greatest,
    lit,
    log,
    nullif,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from basketcast.columns import TOP_PRODUCTS, require_columns
from basketcast.functions.baskets import array_sum
from basketcast.functions.constants import let
from basketcast.functions.scores import all_finite
from basketcast.operators.predictions import SCORE_KEY
from basketcast.operators.projection import with_column_evaluated_once
from basketcast.session import materialize

# A page spans 2 ** PAGE_BITS product numbers, and 2 ** MERGE_BITS summaries are merged at a time.
PAGE_BITS = 12
MERGE_BITS = 8
# Approximate number of score rows a task buffers before packing them.
PACKED_ROWS = 250_000


def evaluate_long_scores(
    scores_df: DataFrame, labels_df: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Compute ``n_products``, ``top_products``, ``label_rank`` and ``product_loss`` per sample and model.

    ``scores_df`` has a ``logit`` per ``sample_id``, ``model_name`` and ``product_no``, in any order; duplicate rows
    count once. ``labels_df`` has one row with the ``label_no`` per ``sample_id``; its other columns pass through.
    Ranks and losses match ``evaluation.judge``, and are null if a sample has no label or its label has no score.
    Predictions with a null or negative product number, or a null, NaN or infinite logit, are dropped as invalid.
    """
    require_columns(scores_df, [*SCORE_KEY, "product_no", "logit"], "score rows")
    pages_df = materialize(_group_into_pages(scores_df, labels_df), "score-pages")
    summaries_df = _summarize_pages(_propagate_label_scores(pages_df), k)
    max_page = pages_df.agg(F.max("page")).first()[0] or 0
    while (max_page := max_page >> MERGE_BITS) > 0:
        summaries_df = _merge_summaries(
            summaries_df.withColumn("page", shiftright("page", MERGE_BITS)),
            [*SCORE_KEY, "page"],
            k,
        )
    merged_df = (
        _merge_summaries(summaries_df, SCORE_KEY, k)
        .filter("is_sound")
        .join(labels_df, "sample_id", "left")
    )
    return merged_df.select(
        *SCORE_KEY,
        *labels_df.drop("sample_id", "label_no").columns,
        "n_products",
        col("best.product_no").alias("top_products"),
        "label_no",
        when(col("own").isNotNull(), col("n_ahead") + 1)
        .cast("int")
        .alias("label_rank"),
        (col("own.cost") - _lowest_cost(col("best")) + log("mass")).alias(
            "product_loss"
        ),
    )


def _group_into_pages(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each page's distinct ``entries``, highest logit first, with the label's entry as ``own`` if present."""
    packed_df = _pack_scores(scores_df).repartition("sample_id", "page")
    pages_df = packed_df.groupBy(*SCORE_KEY, "page").agg(
        collect_set(struct("places", "logits")).alias("parts")
    )
    label_pages_df = labels_df.select(
        "sample_id", "label_no", shiftright("label_no", PAGE_BITS).alias("page")
    )
    labelled_df = with_column_evaluated_once(
        pages_df.join(label_pages_df, ["sample_id", "page"], "left"),
        "entries",
        _entries(),
    )
    label_position = nullif(
        array_position("entries.product_no", col("label_no")), lit(0)
    ).cast("int")
    return labelled_df.select(
        *SCORE_KEY, "page", "entries", get("entries", label_position - 1).alias("own")
    )


def _pack_scores(scores_df: DataFrame) -> DataFrame:
    """Pack rows into partial pages of ``logits`` and page offsets (``places``, null for invalid product numbers).

    Uses Arrow because Spark's built-in list aggregates would first sort, and so spill, all score rows of a task.
    """
    product_no = col("product_no").cast("bigint")
    paged_df = scores_df.select(
        *SCORE_KEY,
        shiftright(greatest(product_no, lit(0)), PAGE_BITS).alias("page"),
        when(product_no >= 0, product_no % (1 << PAGE_BITS))
        .cast("smallint")
        .alias("places"),
        col("logit")
        .cast("float" if dict(scores_df.dtypes)["logit"] == "float" else "double")
        .alias("logits"),
    )
    key_cols = [*SCORE_KEY, "page"]
    list_cols = ["places", "logits"]
    schema = ", ".join(
        f"{name} array<{dtype}>" if name in list_cols else f"{name} {dtype}"
        for name, dtype in paged_df.dtypes
    )

    def collect_lists(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        deduplicated = (
            pa.Table.from_batches(batches)
            .group_by(key_cols + list_cols, use_threads=False)
            .aggregate([])
        )
        aggregated = deduplicated.group_by(key_cols, use_threads=False).aggregate(
            [(name, "list") for name in list_cols]
        )
        return aggregated.rename_columns(key_cols + list_cols).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            if (n_buffered_rows := n_buffered_rows + len(batch)) >= PACKED_ROWS:
                yield from collect_lists(buffer)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield from collect_lists(buffer)

    return paged_df.mapInArrow(pack_partition, schema)


def _entries() -> Column:
    """Merge a page's ``parts`` into sorted, distinct structs of ``cost`` (the negated logit) and ``product_no``."""

    def make_entry(offset: Column, logit: Column) -> Column:
        # Subtract from zero instead of negating to avoid producing -0.0.
        cost = when(offset.isNotNull(), 0.0 - logit.cast("double"))
        return struct(
            cost.alias("cost"),
            (shiftleft("page", PAGE_BITS) + offset).alias("product_no"),
        )

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.eqNullSafe(get(entries, i - 1))
        )

    return let(
        sort_array(
            zip_with(flatten("parts.places"), flatten("parts.logits"), make_entry)
        ),
        deduplicate_sorted,
    )


def _propagate_label_scores(pages_df: DataFrame) -> DataFrame:
    """Join the label's entry (``own``) to the prediction's other pages, replicated per page to avoid skew."""
    label_pages_df = pages_df.filter("own IS NOT NULL")
    other_pages_df = pages_df.filter("own IS NULL").drop("own")
    replicated_df = other_pages_df.select(*SCORE_KEY, "page").join(
        label_pages_df.select(*SCORE_KEY, "own"), list(SCORE_KEY)
    )
    return label_pages_df.unionByName(
        other_pages_df.join(replicated_df, [*SCORE_KEY, "page"], "left")
    )


def _summarize_pages(pages_df: DataFrame, k: int) -> DataFrame:
    """Aggregate each page. ``mass`` is the sum of exp(logit - max logit), which avoids overflow for large logits."""
    entries = col("entries")
    return pages_df.select(
        *SCORE_KEY,
        "page",
        "own",
        all_finite(entries["cost"]).eqNullSafe(True).alias("is_sound"),
        size(entries).cast("bigint").alias("n_products"),
        size(F.filter(entries, lambda entry: entry < col("own"))).alias("n_ahead"),
        F.slice(entries, 1, k).alias("best"),
        array_sum(
            transform(entries["cost"], lambda cost: exp(_lowest_cost(entries) - cost))
        ).alias("mass"),
    )


def _merge_summaries(
    summaries_df: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    aggregated_df = summaries_df.groupBy(*group_cols).agg(
        first("own").alias("own"),
        bool_and("is_sound").alias("is_sound"),
        F.sum("n_products").alias("n_products"),
        F.sum("n_ahead").alias("n_ahead"),
        sort_array(collect_list(struct("best", "mass"))).alias("parts"),
    )
    min_cost = _lowest_cost(get("parts", 0)["best"])
    sum_exp = array_sum(
        transform(
            "parts",
            lambda part: part["mass"] * exp(min_cost - _lowest_cost(part["best"])),
        )
    )
    top_entries = F.slice(sort_array(flatten("parts.best")), 1, k)
    return aggregated_df.withColumns({"best": top_entries, "mass": sum_exp}).drop(
        "parts"
    )


def _lowest_cost(entries: Column) -> Column:
    return get(entries, 0)["cost"]
