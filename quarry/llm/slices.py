"""Record batches cut by the size of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one step in a Python worker handles together.
BLOCK_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: int, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``most`` bytes in a text column; a longer text is a slice of its own."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.binary())
        block = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in sizes]) // most
        cuts = (np.flatnonzero(np.diff(block)) + 1).tolist() if batch.num_rows else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
