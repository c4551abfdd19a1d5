"""Training examples packed into compressed Arrow blocks of a few thousand rows for repeated scans.

Spark decodes, copies and converts every element of an array column when sending it to Python. A block avoids this
overhead because it is transferred as a single binary value.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from basketcast.models.partial_sums import Batches, TreeAggregator, Terms

BLOCK_ROWS = 2_000


def pack_blocks(df: DataFrame, outline_cols: Sequence[str]) -> DataFrame:
    """Pack all rows into compressed Arrow blocks, which should be written with small row groups.

    The narrow ``outline_cols`` are also copied to the ``outline`` column so that Spark can still query them.
    """

    def pack_partition(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                chunk = batch.slice(start, BLOCK_ROWS)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                    writer.write_batch(chunk)
                outline_array = pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk.select(outline_cols).to_struct_array()
                )
                yield pa.record_batch(
                    {"block": [sink.getvalue().to_pybytes()], "outline": outline_array}
                )

    schema = (
        StructType()
        .add("block", "binary")
        .add("outline", ArrayType(df.select(*outline_cols).schema))
    )
    return df.mapInArrow(pack_partition, schema)


class BlockDataset(TreeAggregator):
    """Runs repeated aggregations over the rows in the materialized output of ``pack_blocks``."""

    def __init__(self, blocks_df: DataFrame):
        super().__init__(blocks_df.select("block"))
        self.outline = blocks_df.select(inline("outline"))

    def first(self) -> pa.Table | None:
        """Return the first row with all its columns, or None if the dataset is empty."""
        first_row = self._rows.first()
        return (
            None
            if first_row is None
            else _open_block(first_row.block).read_all().slice(0, 1)
        )

    def total(
        self, compute_terms: Callable[[Batches], Iterable[Terms]], large: bool = False
    ) -> Terms | None:
        def compute_block_terms(batches: Batches) -> Iterable[Terms]:
            return compute_terms(
                chunk
                for batch in batches
                for block in batch["block"]
                for chunk in _open_block(block.as_py())
            )

        return super().total(compute_block_terms, large)


def _open_block(block: bytes) -> pa.RecordBatchReader:
    return pa.ipc.open_stream(block, options=pa.ipc.IpcReadOptions(use_threads=False))
