"""Test that a task packing training data buffers only one block at a time."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

from tenurekit.models.features import FeatureSpace, NumericFeature
from tenurekit.models.training_set import _pack_blocks


def test_pack_blocks_consumes_batches_lazily():
    features = FeatureSpace([NumericFeature("age", 0.0, 1.0, [0.0])], [], {})
    row_ids = np.arange(100)
    columns = {
        "_number_0": row_ids,
        "fold": row_ids * 0,
        "target": row_ids % 2,
        "copies": row_ids + 1,
    }
    batches = iter(
        pa.table(columns | {"hash": -row_ids, "block": row_ids // 10}).to_batches(
            max_chunksize=7
        )
    )
    consumed_batch_sizes = []
    blocks = _pack_blocks(
        features,
        (consumed_batch_sizes.append(batch.num_rows) or batch for batch in batches),
    )
    for block_id, packed in zip(range(10), blocks, strict=True):
        block = pickle.loads(packed["block"][0].as_py())
        assert (block.number, block.numbers[0].tolist()) == (
            block_id,
            [10 * block_id + 9 - n for n in range(10)],
        )
        assert sum(consumed_batch_sizes) <= 10 * (block_id + 1) + 7
