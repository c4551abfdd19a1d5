"""Tests that joining warehouse tables into order lines keeps partition sizes bounded."""

from pyspark.sql.functions import spark_partition_id

from basketcast.sources.warehouse import build_warehouse_lines


def test_join_bounds_partition_size_and_does_not_broadcast_large_part_table(
    spark, set_limits, capsys
):
    set_limits(joinedRowsPerTask=200, maxBroadcastBytes=1_000)
    lineitem_exprs = [
        "id div 4 AS l_orderkey",
        "id % 50 AS l_partkey",
        "id % 4 AS l_linenumber",
        "1d AS l_quantity",
    ]
    orders = spark.range(1_000).selectExpr(
        "id AS o_orderkey", "id % 7 AS o_custkey", "date'2025-01-01' AS o_orderdate"
    )
    part = spark.range(50).selectExpr(
        "id AS p_partkey", "'B' AS p_brand", "string(id) AS p_type"
    )
    lines = build_warehouse_lines(
        spark.range(4_000).selectExpr(*lineitem_exprs), orders, part
    )
    lines.explain()
    assert "Broadcast" not in capsys.readouterr().out
    partition_sizes = (
        lines.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 400
    expected = [((i // 4, i % 4 + 1), f"B/{i % 50}") for i in range(4_000)]
    assert sorted(lines.select("line_seq", "product_code").collect()) == expected
