"""Rows of one block after the other, where blocks are too small to be a Spark group each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, and where each block of a table starts and the last one ends.

    The rows of a block, which agree in all ``keys``, must follow one another; a block may go
    on in the next batch.
    """
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        cuts = _cuts(rows, keys)
        if len(cuts) > 2:
            yield rows.slice(0, cuts[-2]), cuts[:-1]
        waiting = rows.slice(cuts[-2])
    if waiting is not None and waiting.num_rows:
        yield waiting, _cuts(waiting, keys)


def _cuts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(max(rows.num_rows - 1, 0), bool)
    for key in keys:
        values = rows.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.r_[0, np.flatnonzero(new) + 1, rows.num_rows]
