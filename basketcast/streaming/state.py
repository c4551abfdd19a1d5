"""Stateful streaming operators. Per-key state lives in Spark's state store and is committed with stream progress.

Stateful operators shuffle all rows for a key to one task without a map-side combine. Both operators here therefore
reduce each Arrow batch before the shuffle, so skewed keys do not create hot spots.
"""

import datetime
import itertools
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from basketcast.streaming.running import MicroBatch

RecordBatchIterator = Iterator[pa.RecordBatch]
PandasFrameIterator = Iterator[pd.DataFrame]


def track_latest_per_key(
    stream_df: DataFrame,
    key: str | Sequence[str],
    sort_cols: Sequence[str],
    max_rows: int,
    before_batch: bool = False,
    n_entries: int | None = None,
) -> DataFrame:
    """Emit the running row count (``n_rows``) and latest ``max_rows`` rows (``recent``) for each key with new rows.

    ``recent`` is ordered by ``sort_cols``, oldest first. ``newest_before`` is the value of the first sort column in
    the key's latest row before this batch. State holds only the count and those rows, and never expires. Use the
    'update' output mode.

    With ``before_batch``, ``n_rows`` and ``recent`` reflect the state before the batch was applied.

    Transferring a state entry to Python costs far more than updating a key. With ``n_entries``, keys are hashed into
    that many buckets with one state entry each, which bounds this overhead regardless of key cardinality. The bucket
    count must not change across restarts, and ``read_state_snapshot`` cannot read bucketed state.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    value_cols = [
        *sort_cols,
        *(name for name in stream_df.columns if name not in (*key_cols, *sort_cols)),
    ]
    state_schema = (
        StructType()
        .add("n_rows", "long")
        .add("recent", ArrayType(stream_df.select(*value_cols).schema))
    )
    output_schema = StructType([*stream_df.select(*key_cols).schema, *state_schema])
    output_schema.add("newest_before", stream_df.schema[sort_cols[0]].dataType)
    output_cols = pd.Index(output_schema.names)

    def pre_aggregate(batches: RecordBatchIterator) -> RecordBatchIterator:
        """Reduce each Arrow batch to one pickled (key, row count, latest rows) payload per key."""
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "descending") for name in (*key_cols, *sort_cols)]
            )
            key_codes = [
                sorted_batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in key_cols
            ]
            group_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
            group_sizes = np.diff(group_starts, append=len(sorted_batch))
            latest = sorted_batch.filter(
                np.arange(len(sorted_batch)) - np.repeat(group_starts, group_sizes)
                < max_rows
            )
            latest_rows, distinct_keys = zip(
                *(latest[name].to_pylist() for name in value_cols)
            ), sorted_batch.select(key_cols).take(group_starts)
            payloads = [
                pickle.dumps(
                    (key, size, [*itertools.islice(latest_rows, min(size, max_rows))])
                )
                for key, size in zip(
                    zip(*distinct_keys.to_pydict().values()), group_sizes.tolist()
                )
            ]
            yield distinct_keys.append_column("news", pa.array(payloads, pa.binary()))

    def nulls_first_key(row: tuple) -> list[tuple]:
        return [(value is not None, value) for value in row[: len(sort_cols)]]

    def merge_updates(
        pdfs: PandasFrameIterator, get_state: Callable[[tuple], tuple]
    ) -> tuple[dict[tuple, tuple], pd.DataFrame]:
        """Return the updated state and output rows for the keys with new data."""
        updates = {}
        for pdf in pdfs:
            for key, n_new_rows, new_rows in map(pickle.loads, pdf["news"].tolist()):
                n_rows, recent = updates.get(key) or get_state(key)
                updates[key] = (
                    n_rows + n_new_rows,
                    sorted([*map(tuple, recent), *new_rows], key=nulls_first_key)[
                        -max_rows:
                    ],
                )
        output_rows = np.empty((len(updates), len(output_cols)), object)
        for row, (key, new_state) in zip(output_rows, updates.items()):
            _, prior_rows = prior_state = get_state(key)
            n_rows, recent = prior_state if before_batch else new_state
            records = [dict(zip(value_cols, values)) for values in recent]
            row[:] = np.fromiter(
                (*key, n_rows, records, prior_rows[-1][0] if prior_rows else None),
                object,
            )
        # An object array and a prebuilt column index let pandas skip per-column type inference.
        return updates, pd.DataFrame(
            output_rows, columns=output_cols, dtype=object, copy=False
        )

    def update_key_state(
        _: tuple, pdfs: PandasFrameIterator, state: GroupState
    ) -> PandasFrameIterator:
        prior_state = state.get if state.exists else (0, [])
        updates, output_pdf = merge_updates(pdfs, lambda _: prior_state)
        state.update(*updates.values())
        yield output_pdf

    def update_bucket_state(
        _: tuple, pdfs: PandasFrameIterator, state: GroupState
    ) -> PandasFrameIterator:
        state_by_key = pickle.loads(state.get[0]) if state.exists else {}
        updates, output_pdf = merge_updates(
            pdfs, lambda key: state_by_key.get(key, (0, []))
        )
        state.update((pickle.dumps(state_by_key | updates),))
        yield output_pdf

    pre_aggregated_df = stream_df.mapInArrow(
        pre_aggregate,
        StructType([*stream_df.select(*key_cols).schema]).add("news", "binary"),
    )
    mode_and_timeout = "update", GroupStateTimeout.NoTimeout
    if n_entries is None:
        return pre_aggregated_df.groupBy(*key_cols).applyInPandasWithState(
            update_key_state, output_schema, state_schema, *mode_and_timeout
        )
    bucketed_df = pre_aggregated_df.select(
        pmod(xxhash64(*key_cols), lit(n_entries)).alias("entry"), "news"
    )
    return bucketed_df.groupBy("entry").applyInPandasWithState(
        update_bucket_state, output_schema, "members binary", *mode_and_timeout
    )


def read_state_snapshot(batch: MicroBatch) -> DataFrame:
    """Read each key's ``n_rows`` and ``recent`` from the ``track_latest_per_key`` state as of a committed batch."""
    state_df = (
        batch.spark.read.format("statestore")
        .option("batchId", batch.batch_id)
        .load(batch.checkpoint)
    )
    return state_df.select("key.*", "value.groupState.*")


def deduplicate_by_key(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    dedup_window: datetime.timedelta | None = None,
) -> DataFrame:
    """Keep one row per key, regardless of how late duplicates arrive. State holds only the keys.

    If duplicates are known to arrive within ``dedup_window`` of the first occurrence, keys are evicted after about
    twice that duration, which bounds state size. The watermark uses processing time rather than event time, so no
    row is dropped as late.
    """

    def deduplicate_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(key_cols, use_threads=False)
                .aggregate([("place", "min")])[-1]
                .to_numpy()
            )

    locally_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if dedup_window is None:
        return locally_deduped_df.dropDuplicates(list(key_cols))
    watermark_delay = (
        f"{dedup_window // datetime.timedelta(milliseconds=1)} milliseconds"
    )
    watermarked_df = locally_deduped_df.withColumn(
        "_arrived_at", current_timestamp()
    ).withWatermark("_arrived_at", watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark(list(key_cols)).drop(
        "_arrived_at"
    )
