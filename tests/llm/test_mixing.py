"""Tests that source mixing meets its targets and matches sequential weighted fair queuing."""

import collections
import random

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from basketcast.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.support import documents
from tests.support import collect_dicts


def test_mix_meets_targets_and_matches_fair_queue_schedule(spark, set_options):
    """Sources B, a, b, é and null have weights 5, 2, 1, 5 and 2. B and then a hit the repeat cap, so the rest (total weight 8) split 2,250 words."""
    set_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source_sizes = {"B": 100, "a": 150, "b": 1500, "é": 750, None: 500}
    rng = random.Random(1)
    rows = []
    for source, remaining in source_sizes.items():
        while remaining:
            rows.append((source, min(rng.randint(1, 12), remaining)))
            remaining -= rows[-1][1]
    docs_df = documents(
        spark,
        ["word\t" * size for _, size in rows],
        source=[source for source, _ in rows],
    )

    mix = plan_mix(docs_df, cyclic_weights(5, 2, 1))

    report = collect_dicts(mix.report())
    targets = {"B": 300, "a": 450, "b": 281.25, "é": 1406.25, None: 562.5}
    assert {row["source"]: row["target"] for row in report} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in report} == source_sizes
    assert all(
        row["taken"] == row["repeats"] * row["size"] and row["repeats"] <= 3
        for row in report
    )
    for source, target in targets.items():
        assert sum(
            row["taken"] for row in report if row["source"] == source
        ) == pytest.approx(target, abs=12)

    doc_epochs_df = docs_df.select("doc_id", explode(lit([0, 1, 2])).alias("epoch"))
    queued_words = collections.Counter()
    finish_times = []
    for epoch, _, doc_id in sorted(
        doc_epochs_df.select(
            "epoch", xxhash64("doc_id", "epoch", lit(0)), "doc_id"
        ).collect()
    ):
        source, size = rows[doc_id - 1]
        queued_words[source] += size
        finish_times.append(
            (
                queued_words[source] / targets[source],
                list(source_sizes).index(source),
                doc_id,
                size,
            )
        )
    position, expected = 0, []
    for _, _, doc_id, size in sorted(finish_times):
        expected += [(position, doc_id)] * (position + size <= 3000)
        position += size
    assert (
        sorted(map(tuple, mix.schedule.select("position", "doc_id").collect()))
        == expected
    )


def test_mix_sources_preserves_columns_and_drops_ineligible_rows(spark):
    long_text = "word " * 100_000
    docs_df = documents(
        spark,
        [long_text, long_text, None, " ", long_text],
        source=[None, "b", None, "c", "c"],
        size=list("vwxyz"),
    )
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", lit(None)))

    mixed_df = mix_sources(docs_df, named_weights({None: 2, "c": 1}))

    assert mixed_df.columns == docs_df.columns
    assert sorted(map(tuple, mixed_df.select("doc_id", "size").collect())) == [
        (1, "v"),
        (1, "v"),
        (5, "z"),
    ]


def test_corpus_without_words_reports_zero_counts(spark):
    report_df = plan_mix(
        documents(spark, [None, ""], source=["a", None]), cyclic_weights(5, 2, 1)
    ).report()
    assert (
        report_df.select("size", "source_size", "target", "taken").collect()
        == [(0, 0, 0, 0)] * 2
    )
