"""Deletes that follow the catalogue's foreign keys.

Parquet has no ``DELETE``; a delete here is a function from one set of
tables to the next.  It works on key sets held as DataFrames, so one call
removes one row or billions:

* :func:`cascade_closure` expands the keys to delete along ``cascade``
  edges (a product takes its monitor and all-in-one rows; a review takes its
  revisions) with semi joins.
* :func:`restrict_blockers` lists rows outside the closure that still point
  at a row inside it along a ``restrict`` edge, including rows that point at
  a row only the cascade would remove.
* :func:`apply_delete` removes the closure with anti joins.

The schema's edges all reference the parent's key, which keeps each step a
plain equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.schema import CATALOGUE, SPECS, TableSpec
from vitrina.session import checkpointed

BLOCKER_COLUMNS = ("table_name", "rule", "row_key", "value")


def cascade_closure(tables: dict[str, DataFrame], root: str, keys: DataFrame,
                    specs: tuple[TableSpec, ...] = CATALOGUE) -> dict[str, DataFrame]:
    """Keys to delete per table: ``keys`` (one column, the root's key values)
    plus every row reached through ``cascade`` edges.  Each value is a
    one-column DataFrame named ``key`` of distinct key values."""
    doomed = {root: checkpointed(keys.toDF("key").filter(F.col("key").isNotNull()).distinct(), keys.sparkSession)}
    for spec in specs:  # parents come first, so one pass reaches every descendant
        for fk in spec.foreign_keys:
            if fk.on_delete != "cascade" or fk.parent not in doomed or spec.name not in tables:
                continue
            hit = (tables[spec.name]
                   .join(doomed[fk.parent].withColumnRenamed("key", fk.column), fk.column, "left_semi")
                   .select(F.col(spec.key).alias("key")))
            hit = (doomed[spec.name].unionByName(hit) if spec.name in doomed else hit).distinct()
            # Read back: later joins then start from tables, and adaptive execution can split a hot key.
            doomed[spec.name] = checkpointed(hit, keys.sparkSession)
    return doomed


def restrict_blockers(tables: dict[str, DataFrame], doomed: dict[str, DataFrame],
                      specs: tuple[TableSpec, ...] = CATALOGUE) -> DataFrame:
    """Rows that would be left pointing at a deleted row: ``table_name, rule,
    row_key, value`` with rule ``<table>.<column>`` and value the referenced key."""
    found = []
    for spec in specs:
        if spec.name not in tables:
            continue
        for fk in spec.foreign_keys:
            if fk.on_delete != "restrict" or fk.parent not in doomed:
                continue
            child = tables[spec.name]
            if spec.name in doomed:
                child = child.join(doomed[spec.name].withColumnRenamed("key", spec.key), spec.key, "left_anti")
            refs = child.join(doomed[fk.parent].withColumnRenamed("key", fk.column), fk.column, "left_semi")
            found.append(refs.select(F.lit(spec.name).alias("table_name"),
                                     F.lit(f"{spec.name}.{fk.column}").alias("rule"),
                                     F.col(spec.key).cast("string").alias("row_key"),
                                     F.col(fk.column).cast("string").alias("value")))
    if not found:
        any_df = next(iter(tables.values()))
        return any_df.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in BLOCKER_COLUMNS))
    return reduce(DataFrame.unionByName, found).distinct()


def apply_delete(tables: dict[str, DataFrame], doomed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without the doomed rows; tables outside the closure are unchanged."""
    out = dict(tables)
    for name, keys in doomed.items():
        if name in tables:
            key = SPECS[name].key
            out[name] = tables[name].join(keys.withColumnRenamed("key", key), key, "left_anti")
    return out


def delete_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is not among ``keys`` (one column)."""
    return df.join(keys.toDF(on).distinct(), on, "left_anti")
