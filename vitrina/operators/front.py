"""The rows that no other row beats on several measures at once.

A row beats another when it is at least as good in every measure and better in one.  Each
partition first keeps only the rows that none of its own beats, which leaves few.  These are
then compared with all that are left anywhere, a block at a time: a block is small enough to
send to every task, and there are as many blocks as it takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed

_CHUNK = 512


def beaten(points: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Which ``points`` some row of ``by`` beats, smaller numbers being better."""
    out = np.zeros(len(points), np.bool_)
    for start in range(0, len(points), _CHUNK):
        some = points[start:start + _CHUNK, None]
        out[start:start + _CHUNK] = ((by <= some).all(2) & (by < some).any(2)).any(1)
    return out


def front_of(points: np.ndarray) -> np.ndarray:
    """The ``points`` that none of them beats.  A row's sum is larger than that of any row that
    beats it, so in the order of sums each is compared only with what was kept before."""
    points = points[np.argsort(points.sum(1), kind="stable")]
    kept = points[:0]
    for start in range(0, len(points), _CHUNK):
        some = points[start:start + _CHUNK]
        some = some[~beaten(some, kept)]
        kept = np.concatenate([kept, some[~beaten(some, some)]])
    return kept


def undominated(df: DataFrame, low: list[str], high: list[str], block_rows: int = 50_000) -> DataFrame:
    """The distinct values of the numeric columns ``low`` and ``high`` that no others beat, small
    numbers being better in ``low`` and large ones in ``high``.  Rows with a NULL are left out."""
    columns = [*low, *high]
    signs = np.array([1] * len(low) + [-1] * len(high))
    distinct = df.select(columns).dropna().distinct()

    def frame(points: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(points * signs, columns=columns)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.zeros((0, len(columns)))
        for batch in batches:
            kept = front_of(np.concatenate([kept, batch.to_numpy() * signs]))
            if len(kept) > block_rows:  # what has grown this long goes on to the comparison with all
                yield frame(kept)
                kept = kept[:0]
        yield frame(kept)

    left = checkpointed(distinct.mapInPandas(local, distinct.schema), df.sparkSession)
    out, blocks = left, -(-left.count() // block_rows)
    block = F.pmod(F.xxhash64(*columns), F.lit(max(blocks, 1)))
    for number in range(blocks):
        others = df.sparkSession.sparkContext.broadcast(
            left.filter(block == number).toPandas().to_numpy() * signs)  # about ``block_rows`` rows

        def unbeaten(batches: Iterator[pd.DataFrame], others=others) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[~beaten(batch.to_numpy() * signs, others.value)]

        out = out.mapInPandas(unbeaten, distinct.schema)
    return out
