"""Groups of rows inside a task, one at a time, from sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def grouped(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Groups of equal values in the first ``n_keys`` columns, from batches in which they stand together."""
    key, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(k)) for k in range(n_keys)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for at, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            now = tuple(int(x) for x in keys[:, at])
            if now != key and parts:
                yield key, pa.Table.from_batches(parts)
                parts = []
            key = now
            parts.append(batch.slice(at, end - at))
    if parts:
        yield key, pa.Table.from_batches(parts)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of many groups each, none of them cut, from batches sorted by an integer ``key``."""
    left = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if left is None else pa.concat_tables([left, table])
        keys = np.asarray(table.column(key))
        cut = int(np.searchsorted(keys, keys[-1])) if keys.size else 0
        if cut:
            yield table.slice(0, cut)
        left = table.slice(cut)
    if left is not None and left.num_rows:
        yield left
