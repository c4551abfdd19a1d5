"""Tests that the skew-resistant operators match their reference implementations."""

import collections
import itertools
import random

from pyspark.sql.functions import col, greatest, lit

from basketcast.llm.components import connected_components
from basketcast.llm.groups import deduplicate_by_key, with_running_total
from basketcast.session import create_small_df
from tests.llm.support import find_connected_components
from tests.support import collect_dicts

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_connected_components_on_long_path_and_star_centered_on_max_node(
    spark, set_options
):
    set_options(NO_COALESCE_CONF)
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [*itertools.pairwise(path), *((999, leaf) for leaf in range(100, 300))]
    adjacency = collections.defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    edges_df = create_small_df(
        spark,
        [{"a": a, "b": b} for a, b in [*edges, *edges[:5], (500, 500)]],
        "a long, b long",
    )

    actual = dict(connected_components(edges_df, "a", "b").collect())

    assert actual == {
        node: root
        for node, root in find_connected_components(adjacency).items()
        if node != root
    }


def test_running_total_spans_range_partitions_of_hot_key(spark, set_options):
    set_options(NO_COALESCE_CONF)
    df = spark.range(300).withColumn("key", greatest(col("id") % 10, lit(8)))
    rows = collect_dicts(with_running_total(df, "total", col("id"), ["id"], "key"))
    assert len(rows) == 300
    for row in rows:
        assert row["total"] == sum(
            n for n in range(row["id"] + 1) if max(n % 10, 8) == row["key"]
        )


def test_deduplicate_by_key_keeps_max_row_and_drops_null_keys(spark):
    df = spark.sql(
        "VALUES (1, 'a', map(1, 1)), (1, 'b', map(2, 2)), (2, NULL, NULL), (NULL, 'c', NULL)"
    )
    deduplicated_df = deduplicate_by_key(
        df.toDF("id", "text", "odd.name"), "id", "text"
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "b", {2: 2}),
        (2, None, None),
    ]
