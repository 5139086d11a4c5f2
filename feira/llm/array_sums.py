"""Distributed element-wise sum of fixed-size per-partition arrays, such as sketches or model weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK_SIZE = 2**13
_BLOCKS_SCHEMA = "start long, values binary"

Batches = Iterator[pa.RecordBatch]


def sum_partition_arrays(
    df: DataFrame, size: int, aggregate_partition: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the float32 arrays of length ``size`` that ``aggregate_partition`` returns for each partition of ``df``.

    Executors sum the arrays block by block, so only the total is collected to the driver.
    """

    def sum_blocks(batches: Batches) -> np.ndarray:
        total = np.zeros(size, np.float32)
        for batch in batches:
            for start, block_bytes in zip(batch["start"].to_pylist(), batch["values"]):
                total[start : start + _BLOCK_SIZE] += np.frombuffer(
                    block_bytes.as_buffer(), np.float32
                )
        return total

    def make_block_mapper(
        compute_array: Callable[[Batches], np.ndarray],
    ) -> Callable[[Batches], Batches]:
        def emit_blocks(batches: Batches) -> Batches:
            values = np.asarray(compute_array(batches), np.float32)
            for start in range(0, size, _BLOCK_SIZE):
                if (block := values[start : start + _BLOCK_SIZE]).any():
                    yield pa.record_batch(
                        {"start": [start], "values": [block.tobytes()]}
                    )

        return emit_blocks

    blocks_df = df.mapInArrow(
        make_block_mapper(aggregate_partition), _BLOCKS_SCHEMA
    ).repartition("start")
    return sum_blocks(
        blocks_df.mapInArrow(make_block_mapper(sum_blocks), _BLOCKS_SCHEMA)
        .toArrow()
        .to_batches()
    )
