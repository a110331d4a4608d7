"""Sharding by sampled splitters: near-equal shards of records whose sizes differ widely.

1. Each record gets a position, a 64-bit number: the high bits hash its grouping value
   (equal texts lie together), the low bits hash its id, so even one value that holds a
   third of all records can be cut.
2. A sample weighted by size picks positions; its quantiles are the first boundaries.
3. Records are counted per range.  A range with more than twice its share of the bytes or
   the rows is overfull: a new sample drawn only there gives it more boundaries, until no
   range is overfull or none can be cut further.
4. Inside each range a running sum places every record; with the ranges' totals this is its
   place in the whole order, cut into shards of equal size.  A shard misses the mean by at
   most one record.

The text is read once, for its size and hashes.  The steps above work on a narrow table
kept in the checkpoint folder.  The driver holds only samples and range totals, both bounded
by parameters.

Defined cases: a null size counts as 0; repeated rows are separate records; records with
null ids or values are placed like others; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import checkpointed

_LOW_BITS = 24


def _longs(values: list[int]) -> Column:
    """A constant array, short in the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(position: Column, boundaries: list[int]) -> Column:
    """How many boundaries are at or below ``position``, by binary search."""
    steps = max(1, len(boundaries).bit_length())
    padded = _longs(boundaries + [2**63 - 1] * (2**steps - 1 - len(boundaries)))
    halves = F.array(*[F.lit(2**k) for k in reversed(range(steps))])
    return F.aggregate(halves, F.lit(0), lambda found, half: F.when(
        F.get(padded, found + half - 1) <= position, found + half).otherwise(found))


def _sample(records: DataFrame, points: int, total_bytes: int, total_rows: int, seed: int) -> list[int]:
    """About ``points`` positions, drawn in proportion to each record's share of bytes and rows."""
    share = (F.col("_size") / F.lit(float(max(total_bytes, 1))) + F.lit(1.0 / max(total_rows, 1))) / 2
    draw = F.pmod(F.xxhash64(F.lit(seed), "_position", "_row"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.floor(share * points + draw).cast("int")
    rows = records.select("_position", times.alias("times")).filter("times > 0").collect()
    return sorted(p for p, times in rows for _ in range(times))


def _totals(records: DataFrame, boundaries: list[int]) -> dict[int, tuple[int, int]]:
    rows = (records.groupBy(_range_of(F.col("_position"), boundaries).alias("range"))
            .agg(F.sum("_size"), F.count(F.lit(1))).collect())
    return {r[0]: (r[1], r[2]) for r in rows}


def shard_by_size(records: DataFrame, shards: int, size: Column, together: Column, keep: list[Column],
                  ranges_per_shard: int = 16, points_per_range: int = 8) -> DataFrame:
    """``keep`` columns with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    ``together`` is the value whose equal records should lie side by side; ``keep`` should be
    narrow (ids and measures; :func:`write_shards` brings the texts along).
    """
    spark = records.sparkSession
    low = (1 << _LOW_BITS) - 1
    narrow = records.select(F.struct(*keep).alias("_kept"), F.coalesce(size, F.lit(0)).cast("long").alias("_size"),
                            F.xxhash64(together).alias("_value"), F.monotonically_increasing_id().alias("_row"))
    narrow = checkpointed(narrow.select("_kept", "_size", "_row", F.col("_value").bitwiseAND(F.lit(~low)).bitwiseOR(
        F.xxhash64("_row", "_kept").bitwiseAND(F.lit(low))).alias("_position")), spark)
    total_bytes, total_rows = narrow.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count(F.lit(1))).first()

    ranges = shards * ranges_per_shard
    sample = _sample(narrow, ranges * points_per_range, total_bytes, total_rows, seed=0)
    boundaries = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []
    for seed in range(1, 64):
        totals = _totals(narrow, boundaries)
        overfull = {r: max(b / max(total_bytes, 1), n / max(total_rows, 1)) * ranges
                    for r, (b, n) in totals.items() if n > 1
                    and (b * ranges > 2 * total_bytes + ranges or n * ranges > 2 * total_rows + ranges)}
        if not overfull:
            break
        inside = narrow.filter(F.array_contains(_longs(sorted(overfull)), _range_of(
            F.col("_position"), boundaries).cast("long")))
        wanted = round(sum(overfull.values()) * points_per_range) + 1
        again = _sample(inside, wanted, sum(totals[r][0] for r in overfull), sum(totals[r][1] for r in overfull), seed)
        by_range: dict[int, list[int]] = {}
        for p in again:
            by_range.setdefault(bisect_right(boundaries, p), []).append(p)
        cuts = {found[len(found) * k // pieces] for r, found in by_range.items()
                for pieces in [int(2 * overfull.get(r, 1)) + 1] for k in range(1, pieces)}
        if cuts <= set(boundaries):  # what is left in these ranges lies on one position
            break
        boundaries = sorted(set(boundaries) | cuts)

    per_range = [totals.get(r, (0, 0)) for r in range(len(boundaries) + 1)]
    bytes_before = _longs([0, *accumulate(b for b, _ in per_range)])
    rows_before = _longs([0, *accumulate(n for _, n in per_range)])
    ordered = Window.partitionBy("_range").orderBy("_position", "_row")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (narrow.withColumn("_range", _range_of(F.col("_position"), boundaries))
              .withColumn("_upto", F.sum("_size").over(running)).withColumn("_nth", F.row_number().over(ordered))
              .select("_kept", (F.get(rows_before, F.col("_range")) + F.col("_nth") - 1).alias("_place"),
                      # a record goes where its middle byte falls
                      F.least(F.lit(shards - 1), F.floor(
                          (2 * (F.get(bytes_before, F.col("_range")) + F.col("_upto")) - F.col("_size"))
                          * F.lit(float(shards)) / F.lit(2.0 * max(total_bytes, 1)))).cast("int").alias("shard")))
    placed = checkpointed(placed, spark)
    starts = dict(placed.groupBy("shard").agg(F.min("_place")).collect())
    first = _longs([starts.get(s, 0) for s in range(shards)])
    return placed.select("_kept.*", "shard", (F.col("_place") - F.get(first, F.col("shard"))).alias("slot"))


def write_shards(records: DataFrame, placed: DataFrame, on: str, path: str) -> None:
    """Write ``records`` as Parquet, one folder per shard, rows in slot order.

    ``on`` is a unique id that both frames hold.
    """
    (records.join(placed.select(on, "shard", "slot"), on)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
