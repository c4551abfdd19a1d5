"""Tests that salted joins return the same rows as a plain join without sending a hot key to a single task."""

from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from basketcast.operators.joins import salted_lookup


def test_salted_lookup_spreads_hot_key_across_partitions(spark, set_options):
    set_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(4_000).withColumn(
        "key", when(col("id") > 0, least("id", lit(10)))
    )
    lookup_df = spark.range(5, 20).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )

    actual = (
        salted_lookup(skewed_df, lookup_df, "key", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )

    expected = [(i, None if i < 5 else -min(i, 10)) for i in range(4_000)]
    assert sorted((row["id"], row["value"]) for row in actual) == expected
    assert all(
        sum(row["task"] == partition_id for row in actual) > 800
        for partition_id in range(4)
    )
