"""Mix the sources of a corpus to target weights using weighted fair queueing."""

import dataclasses
import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from basketcast.llm.expressions import columns_except, word_count
from basketcast.llm.groups import deduplicate_by_key, with_running_total
from basketcast.operators.joins import salted_lookup
from basketcast.session import materialize

# Approximate maximum number of words per output partition.
WORDS_PER_PARTITION = 8_000_000

# Adds ``weight`` to a DataFrame with one row per ``source``. Its ``queue`` column sorts sources by code point, nulls last.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclasses.dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix. Sizes, targets and positions are measured in words.

    ``documents`` has ``doc_id``, ``source``, ``size``, and the ``source_size`` and ``target`` of its source.
    ``schedule`` has one row per occurrence of a document: ``doc_id``, ``epoch`` (zero-based), ``finish_time``, and its
    start ``position``. In position order, every contiguous range contains the sources in their target proportions.
    """

    documents: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return ``documents`` with the number of times each is scheduled (``repeats``) and the words used (``taken``)."""
        repeats = coalesce("count", lit(0))
        doc_counts = self.documents.join(
            self.schedule.groupBy("doc_id").count(), "doc_id", "left"
        )
        return doc_counts.withColumns(
            {"repeats": repeats, "taken": repeats * col("size")}
        ).drop("count")


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""
    weight = lit([float(weight) for weight in weights])[
        ((col("turn") - 1) % len(weights)).cast("int")
    ]
    return lambda sources: with_running_total(
        sources, "turn", lit(1), ["queue"]
    ).withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``budget_share`` times the total word count across sources and sample documents to fill it.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed by weight. Each source has a
    queue of its documents, reshuffled for every epoch. A document's virtual finish time is the cumulative word count
    of its queue, including that document, divided by the source's target. The queues are merged by finish time and
    truncated at the budget. The plan depends only on ``seed`` and the rows, not on their order or partitioning.

    Documents are never split, so a source can miss its target by up to the size of its largest document.
    A null ``source`` is treated as a separate source. Documents without words are never scheduled. Ties are broken by
    source order. Rows with a null ``doc_id`` are dropped, and rows are deduplicated by ``doc_id``, keeping the
    greatest text. Other columns are ignored, and empty input produces an empty plan.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    docs = deduplicate_by_key(
        docs.select("doc_id", "source", "text"), "doc_id", "text", "source"
    )
    queue_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
    doc_sizes = docs.select(
        "doc_id",
        "source",
        queue_key.alias("queue"),
        word_count(col("text")).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    sources = materialize(
        weights(
            doc_sizes.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
        ),
        "sources",
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _with_targets(sources, budget, max_epochs).select(
        "queue", "source_size", "target"
    )
    documents = materialize(
        salted_lookup(doc_sizes, targets, "queue", "doc_id"), "document-targets"
    )

    size = col("size")
    queued = documents.filter("size > 0 AND target > 0").select(
        "queue",
        "doc_id",
        "size",
        "target",
        explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch"),
    )
    queued = queued.withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
    queued = with_running_total(
        queued, "queued", size, ["epoch", "lot", "doc_id"], "queue"
    )
    finish_times = queued.select(
        "queue",
        "doc_id",
        "size",
        "epoch",
        (col("queued") / col("target")).alias("finish_time"),
    )
    within_budget = with_running_total(
        finish_times, "served", size, ["finish_time", "queue"]
    ).filter(col("served") <= budget)
    schedule = within_budget.select(
        "doc_id", "epoch", "finish_time", (col("served") - size).alias("position")
    )
    return MixPlan(documents.drop("queue"), schedule)


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, repeated and ordered as scheduled by ``plan_mix``.

    Each partition is a contiguous range of the mix, so reading the output files in name order preserves the mix order.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text", "source")
    schedule = plan_mix(docs, weights, budget_share, max_epochs, seed).schedule.select(
        "doc_id", "position"
    )
    schedule = materialize(schedule, "uses")
    end_position = (schedule.agg(F.max("position")).first()[0] or 0) + 1
    n_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(end_position / WORDS_PER_PARTITION),
    )
    # Positions are word offsets, so equal-width ranges give balanced partitions without sampling.
    partition_id = expr(f"position div {math.ceil(end_position / n_partitions)}").cast(
        "int"
    )
    scheduled_docs = docs.select(
        "doc_id", struct(*columns_except(docs.columns, ())).alias("row")
    ).join(schedule, "doc_id")
    return (
        scheduled_docs.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until the budget or every source is exhausted."""
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * max_epochs
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        aggregates = (
            count_if(is_exhausted),
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, weight)),
        )
        n_exhausted, exhausted_words, remaining_weight = (
            sources.filter(weight > 0).agg(*aggregates).first()
        )
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = (budget - (exhausted_words or 0)) / remaining_weight
        prev_n_exhausted = n_exhausted
