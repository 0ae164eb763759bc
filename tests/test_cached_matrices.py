"""Cached blocks are sent to Python workers in small batches, regardless of partition size."""

from dataclasses import replace

import numpy as np
import pytest

from stationcast.models.matrices import Matrices


def test_large_partition_is_sent_to_python_in_small_batches(spark):
    num_rows = 60_000
    original_conf = spark.conf.getAll
    with Matrices.of(
        spark.range(0, num_rows, 1, 1), "array_repeat(double(id), 50)"
    ).cached() as cached:
        batch_sizes = replace(
            cached, decode=lambda column: [column.nbytes]
        ).sum_partitions(list)
        assert cached.sum(np.sum) == 50 * sum(range(num_rows))
    assert max(batch_sizes) < 8 * 2**20 < sum(batch_sizes) / 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("sql_type", "number_type"), [("float", np.float32), ("double", np.float64)]
)
def test_decoding_cached_blocks_is_zero_copy(spark, sql_type, number_type):
    with Matrices.of(
        spark.range(0, 9, 1, 1), f"array_repeat({sql_type}(id), 3)"
    ).cached(block_rows=3) as cached:
        column = cached.table.toArrow().column(0).combine_chunks()
    blocks = list(cached.decode(column))
    arrow_buffer = np.frombuffer(column.buffers()[-1], np.uint8)
    assert all(
        np.shares_memory(block, arrow_buffer) and block.flags.aligned
        for block in blocks
    )
    expected = np.arange(9, dtype=number_type).repeat(3).reshape(9, 3)
    np.testing.assert_array_equal(np.vstack(blocks), expected, strict=True)
