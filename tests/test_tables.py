"""Tests that versioned tables commit atomically and never modify existing files."""

import pytest
from pyspark.sql.functions import raise_error

from basketcast.operators.joins import KeySet
from basketcast.session import create_small_df
from basketcast.sources import tables
from basketcast.sources.tables import VersionedTable, get_table_fingerprint, read_table
from tests.support import day, get_file_mtimes


def make_key_value_df(spark, *rows):
    return create_small_df(
        spark,
        [{"key": key, "value": value} for key, value in rows],
        "key string, value int",
    )


def test_replace_preserves_old_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = VersionedTable(spark, str(tmp_path))
    first_version_df = table.replace(make_key_value_df(spark, ("a", 1)))
    old_mtimes = get_file_mtimes(tmp_path)
    old_fingerprint = get_table_fingerprint(spark, table.path)
    table.replace(make_key_value_df(spark, ("b", 2)))
    assert read_table(spark, table.path).collect() == [("b", 2)]
    assert first_version_df.collect() == [("a", 1)]
    assert old_mtimes.items() < get_file_mtimes(tmp_path).items()
    assert get_table_fingerprint(spark, table.path) != old_fingerprint


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.stage(make_key_value_df(spark, ("half", 0)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        read_table(spark, table.path)
    table.replace(make_key_value_df(spark, ("a", 1)), state="good")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1).select(raise_error("disk full").cast("int")), state="bad"
        )
    table.stage(make_key_value_df(spark, ("half", 0)))
    assert (table.read().collect(), table.notes()) == ([("a", 1)], {"state": "good"})


def test_partitions_are_readable_as_plain_parquet(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    assert table.replace(make_key_value_df(spark)).collect() == []
    table.append(make_key_value_df(spark, ("a", 1), ("b", 2)))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    assert spark.read.parquet(f"{table.folders()[-1]}/key=b").collect() == [(2,)]


def make_dated_df(spark, *rows):
    records = [
        {"day": day_no and day(day_no), "key": key, "value": value}
        for day_no, key, value in rows
    ]
    return create_small_df(spark, records, "day date, key string, value int")


def upsert(table, df):
    table.upsert(df, KeySet(df.select("day", "key")))


def test_receipts_accumulate_until_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create(make_key_value_df(spark).schema)
    assert (table.read().collect(), table.receipts()) == ([], None)
    for receipt_id in (1, 2):
        table.append(
            make_key_value_df(spark, ("a", 1)),
            receipts=spark.range(receipt_id, receipt_id + 1),
        )
    assert (table.read().count(), sorted(table.receipts().collect())) == (
        2,
        [(1,), (2,)],
    )
    table.replace(make_key_value_df(spark))
    assert table.receipts() is None


def test_writer_does_not_list_versions_after_first_commit(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    for value in range(3):
        table.append(make_key_value_df(spark, ("a", value)))
        monkeypatch.setattr(tables.VersionStore, "started", None)
    assert sorted(table.read().select("value").collect()) == [*zip(range(3))]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(make_key_value_df(spark, ("a", 1)).drop("value"))
