"""Integrity checks over whole tables, driven by :mod:`vitrina.schema` specs.

Every check returns violations in one shape, all strings:
``table_name, rule, column_name, row_key, value``.

* Row rules (required values, ranges, vendor lists, lengths, upper case)
  need no shuffle: one narrow scan per table turns each row into zero or
  more violations with ``explode``.
* Key rules (primary keys, unique values) are a grouped count, combined
  map-side before the shuffle; foreign keys are an anti join against the
  parent's key counts (the same aggregate as its primary-key check), sized
  at run time by adaptive execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.columns import ts_text
from vitrina.session import checkpointed
from vitrina.schema import CATALOGUE, TableSpec

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "value")


def _violation(rule: str, column: str, value: Column | None) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                    (value.cast("string") if value is not None else F.lit(None).cast("string")).alias("value"))


def _empty(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in VIOLATION_COLUMNS))


def row_rule_findings(spec: TableSpec) -> Column:
    """The row-level rules of ``spec`` that a row breaks, as an array of ``rule, column_name, value``.

    NULLs fail only ``not_null``.
    """
    checks: list[Column] = []
    for col in spec.required:
        checks.append(F.when(F.col(col).isNull(), _violation("not_null", col, None)))
    range_conditions: dict[str, list[Column]] = {}
    for col in spec.integer_columns:
        range_conditions.setdefault(col, []).append(F.col(col) < 0)
    for r in spec.ranges:
        cond = F.col(r.column) <= r.low if r.strict else F.col(r.column) < r.low
        range_conditions.setdefault(r.column, []).append(cond)
    for col, conds in range_conditions.items():
        checks.append(F.when(reduce(lambda a, b: a | b, conds), _violation("range", col, None)))
    for col, values in spec.enums:
        checks.append(F.when(~F.col(col).isin(*values), _violation("enum", col, F.col(col))))
    for col, limit in spec.max_lengths:
        # An excess made only of trailing spaces is cut on store, not rejected.
        checks.append(F.when(F.length(F.rtrim(F.col(col))) > limit,
                             _violation("max_length", col, F.col(col))))
    for col in spec.upper_case:
        checks.append(F.when(F.col(col) != F.upper(F.col(col)), _violation("upper_case", col, F.col(col))))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def row_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking a row-level rule of ``spec``."""
    return (df.select(F.col(spec.key).cast("string").alias("row_key"), F.explode(row_rule_findings(spec)).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "v.rule", "v.column_name", "row_key", "v.value"))


def key_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per key value (NULL included), combined map-side."""
    return df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))


def primary_key_violations(df: DataFrame, spec: TableSpec, counts: DataFrame | None = None) -> DataFrame:
    """Key values that are NULL or on more than one row (rows counted as given)."""
    counts = counts if counts is not None else key_counts(df, spec)
    return (counts
            .filter(F.col(spec.key).isNull() | (F.col("n") > 1))
            .select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.lit(spec.key).alias("column_name"),
                    F.col(spec.key).cast("string").alias("row_key"),
                    F.col("n").cast("string").alias("value")))


def _as_text(df: DataFrame, col: str) -> Column:
    if dict(df.dtypes)[col].startswith("timestamp"):
        return ts_text(col)
    return F.col(col).cast("string")


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values of a unique column (or column set) on more than one row; NULLs exempt."""
    out = []
    for cols in spec.unique:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        value = F.concat_ws(" ", *[_as_text(df, c) for c in cols])
        out.append(df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") > 1)
                   .select(F.lit(spec.name).alias("table_name"), F.lit("unique").alias("rule"),
                           F.lit(",".join(cols)).alias("column_name"),
                           F.lit(None).cast("string").alias("row_key"), value.alias("value")))
    return reduce(DataFrame.unionByName, out) if out else _empty(df)


def foreign_key_violations(tables: dict[str, DataFrame], spec: TableSpec,
                           parent_keys: dict[str, DataFrame] | None = None) -> DataFrame:
    """Non-NULL references of ``spec``'s table with no parent row.

    ``parent_keys`` may map a parent table to its distinct key values (for
    instance the primary-key counts), so each parent is aggregated once.
    """
    child = tables[spec.name]
    out = []
    for fk in spec.foreign_keys:
        shared = parent_keys.get(fk.parent) if parent_keys else None
        if shared is not None and fk.parent_column in shared.columns:
            keys = shared.select(F.col(fk.parent_column).alias(fk.column))
        else:
            keys = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
        present = child.filter(F.col(fk.column).isNotNull())
        # A key that many rows share is looked up once.  What has no parent is read back from a
        # table, so adaptive execution can split it if many rows share it.
        orphans = checkpointed(present.select(fk.column).distinct().join(keys, fk.column, "left_anti"), child.sparkSession)
        out.append(present.join(orphans, fk.column, "left_semi")
                   .select(F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                           F.lit(fk.column).alias("column_name"),
                           F.col(spec.key).cast("string").alias("row_key"),
                           F.col(fk.column).cast("string").alias("value")))
    return reduce(DataFrame.unionByName, out) if out else _empty(child)


def catalogue_row_violations(tables: dict[str, DataFrame],
                             specs: tuple[TableSpec, ...] = CATALOGUE) -> DataFrame:
    parts = [row_rule_violations(tables[s.name], s) for s in specs]
    return reduce(DataFrame.unionByName, parts).distinct()


def catalogue_key_violations(tables: dict[str, DataFrame],
                             specs: tuple[TableSpec, ...] = CATALOGUE) -> DataFrame:
    # Every foreign key of the catalogue references its parent's primary key,
    # so one count per table serves both the key check and the orphan checks.
    counts = {s.name: key_counts(tables[s.name], s) for s in specs}
    parts = []
    for s in specs:
        parts.append(primary_key_violations(tables[s.name], s, counts[s.name]))
        if s.unique:
            parts.append(unique_violations(tables[s.name], s))
        if s.foreign_keys:
            parts.append(foreign_key_violations(tables, s, counts))
    return reduce(DataFrame.unionByName, parts).distinct()


def catalogue_violations(tables: dict[str, DataFrame],
                         specs: tuple[TableSpec, ...] = CATALOGUE) -> DataFrame:
    """Every declared rule over every table at once; empty exactly when all hold."""
    return (catalogue_row_violations(tables, specs)
            .unionByName(catalogue_key_violations(tables, specs)).distinct())
