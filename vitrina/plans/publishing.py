"""Publishing catalogue data that keeps every declared rule.

* :func:`catalog_clean_publish` publishes the rows that keep the rules and
  sets the others aside with their reasons.
* :func:`append_review_batches` adds batches of reviews and revisions to the
  stored catalogue, each batch whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.checks import row_rule_findings
from vitrina.plans.audits import CATALOG_ROW_RULE_AUDIT_SQL
from vitrina.schema import CATALOGUE, SPECS, TableSpec
from vitrina.session import checkpointed, new_run_dir
from vitrina.sources.csv import fill_defaults
from vitrina.sources.store import (commit_snapshot, committed_versions, current_version, new_snapshot_dir, write_table,
                                   write_tables)
from vitrina.sources.tables import read_table


def _reason(rule: str, columns: tuple[str, ...]) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(",".join(columns)).alias("column_name"))


def _mark(rows: DataFrame, keys: DataFrame, columns: tuple[str, ...], into: str, reason: Column) -> DataFrame:
    """Add ``reason`` to the array ``into`` of rows whose ``columns`` are among ``keys``."""
    marked = rows.join(keys.select(*columns).withColumn("_hit", F.lit(True)), list(columns), "left")
    return marked.withColumn(into, F.when(F.col("_hit"), F.array_append(into, reason))
                             .otherwise(F.col(into))).drop("_hit")


def _key_rules(spec: TableSpec) -> list[tuple[str, tuple[str, ...]]]:
    return [("primary_key", (spec.key,)), *[("unique", columns) for columns in spec.unique]]


def shared_keys(rows: DataFrame, spec: TableSpec) -> dict[str, DataFrame]:
    """Keys and unique values that several of the distinct ``rows`` hold, by rule and columns."""
    return {f"{spec.name}_{rule}_{'_'.join(columns)}":
            rows.dropna(subset=list(columns)).groupBy(*columns).count().filter("count > 1").select(*columns)
            for rule, columns in _key_rules(spec)}


def missing_parents(rows: DataFrame, spec: TableSpec, published: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Values of each reference of ``rows`` that name no ``published`` row."""
    return {f"{spec.name}_{fk.column}":
            rows.select(fk.column).dropna().distinct()
            .join(published[fk.parent].select(F.col(fk.parent_column).alias(fk.column)), fk.column, "left_anti")
            for fk in spec.foreign_keys}


def judge_rows(rows: DataFrame, spec: TableSpec, keys: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the rules each breaks (``faults``) and its references to nothing (``missing_parents``)."""
    of_rules = F.transform(row_rule_findings(spec),
                           lambda v: F.struct(v.rule.alias("rule"), v.column_name.alias("column_name")))
    none = F.array().cast("array<struct<rule:string,column_name:string>>")
    judged = rows.withColumn("faults", of_rules).withColumn("missing_parents", none)
    for rule, columns in _key_rules(spec):
        judged = _mark(judged, keys[f"{spec.name}_{rule}_{'_'.join(columns)}"], columns, "faults", _reason(rule, columns))
    for fk in spec.foreign_keys:
        judged = _mark(judged, keys[f"{spec.name}_{fk.column}"], (fk.column,), "missing_parents",
                       _reason("foreign_key", (fk.column,)))
    return judged


def publish_clean(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the rows of the eight ``tables`` that keep every rule as one new snapshot under ``root``.

    Identical rows count once.  Rows that break a rule or share a key or unique value with a
    different row are faulty; other rows that refer to no published row are orphaned.  Both go to
    ``quarantine`` in the snapshot with their reasons.  Tables are published after those they refer
    to, so one pass settles every chain of references.

    Distinct rows, shared keys and missing parents are written once and read back: later steps
    don't repeat the work, and joins know their true size, so that Spark broadcasts or splits them.
    Returns ``table_name, rows_read, repeated_rows, faulty_rows, orphaned_rows, published_rows``.
    """
    snap = new_snapshot_dir(root)
    rows = write_tables({s.name: tables[s.name].groupBy(*s.column_names).agg(F.count(F.lit(1)).alias("_copies"))
                         for s in CATALOGUE}, f"{snap}/_distinct")
    keys = write_tables({k: v for s in CATALOGUE for k, v in shared_keys(rows[s.name], s).items()}, f"{snap}/_keys")
    clean = (F.size("faults") == 0) & (F.size("missing_parents") == 0)
    written: dict[str, DataFrame] = {}
    while len(written) < 2 * len(CATALOGUE):
        ready = [s for s in CATALOGUE if s.name not in written and all(fk.parent in written for fk in s.foreign_keys)]
        missing = {k: v for s in ready for k, v in missing_parents(rows[s.name], s, written).items()}
        if missing:
            keys |= write_tables(missing, f"{snap}/_keys")
        judged = {s.name: judge_rows(rows[s.name], s, keys) for s in ready}
        written |= write_tables(
            {name: j.filter(clean).select(*SPECS[name].column_names) for name, j in judged.items()}
            | {f"quarantine/{name}": j.filter(~clean).drop("_copies") for name, j in judged.items()}, snap)
    commit_snapshot(spark, root, snap)
    counts = []
    for name in rows:
        counts += [
            rows[name].agg(F.lit(name).alias("table_name"), F.sum("_copies").alias("rows_read"),
                           F.sum(F.col("_copies") - 1).alias("repeated_rows")),
            written[f"quarantine/{name}"].agg(F.lit(name).alias("table_name"),
                                              F.count_if(F.size("faults") > 0).alias("faulty_rows"),
                                              F.count_if(F.size("faults") == 0).alias("orphaned_rows")),
            written[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("published_rows"))]
    columns = ("rows_read", "repeated_rows", "faulty_rows", "orphaned_rows", "published_rows")
    return (reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), counts).groupBy("table_name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns]))


def catalog_clean_publish(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish a catalogue that keeps every declared rule, setting aside what breaks one."""
    return publish_clean(spark, {s.name: read_table(spark, data_dir, s.name) for s in CATALOGUE},
                         out_root or new_run_dir(spark, "catalog_clean_publish"))


CATALOG_CLEAN_PUBLISH_SQL = """
WITH faults AS (SELECT table_name, row_key FROM ({row_rules}) v),
p AS (SELECT DISTINCT * FROM products), m AS (SELECT DISTINCT * FROM monitors), c AS (SELECT DISTINCT * FROM cpus),
g AS (SELECT DISTINCT * FROM gpus), b AS (SELECT DISTINCT * FROM monoblocks), u AS (SELECT DISTINCT * FROM users),
r AS (SELECT DISTINCT * FROM reviews), v AS (SELECT DISTINCT * FROM review_revs),
-- A row-rule finding names its row by key; rows that share a key are all faulty anyway.
pf AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 OR CAST(id AS VARCHAR) IN
         (SELECT row_key FROM faults WHERE table_name = 'products') AS bad FROM p),
mf AS (SELECT *, count(*) OVER (PARTITION BY product_id) > 1 OR count(*) OVER (PARTITION BY model) > 1
         OR CAST(product_id AS VARCHAR) IN (SELECT row_key FROM faults WHERE table_name = 'monitors') AS bad FROM m),
cf AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 OR CAST(id AS VARCHAR) IN
         (SELECT row_key FROM faults WHERE table_name = 'cpus') AS bad FROM c),
gf AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 OR CAST(id AS VARCHAR) IN
         (SELECT row_key FROM faults WHERE table_name = 'gpus') AS bad FROM g),
bf AS (SELECT *, count(*) OVER (PARTITION BY product_id) > 1 OR count(*) OVER (PARTITION BY model) > 1
         OR CAST(product_id AS VARCHAR) IN (SELECT row_key FROM faults WHERE table_name = 'monoblocks') AS bad FROM b),
uf AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 OR count(*) OVER (PARTITION BY email) > 1
         OR CAST(id AS VARCHAR) IN (SELECT row_key FROM faults WHERE table_name = 'users') AS bad FROM u),
rf AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 OR CAST(id AS VARCHAR) IN
         (SELECT row_key FROM faults WHERE table_name = 'reviews') AS bad FROM r),
vf AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 OR count(*) OVER (PARTITION BY review_id, modified_at) > 1
         OR CAST(id AS VARCHAR) IN (SELECT row_key FROM faults WHERE table_name = 'review_revs') AS bad FROM v),
po AS (SELECT id, bad, false AS lost FROM pf),
mo AS (SELECT product_id AS id, bad, product_id NOT IN (SELECT id FROM po WHERE NOT bad) AS lost FROM mf),
co AS (SELECT id, bad, false AS lost FROM cf), go AS (SELECT id, bad, false AS lost FROM gf),
bo AS (SELECT product_id AS id, bad, product_id NOT IN (SELECT id FROM po WHERE NOT bad)
         OR monitor_part_id NOT IN (SELECT id FROM mo WHERE NOT bad AND NOT lost)
         OR cpu_id NOT IN (SELECT id FROM co WHERE NOT bad)
         OR gpu_id NOT IN (SELECT id FROM go WHERE NOT bad) AS lost FROM bf),
uo AS (SELECT id, bad, false AS lost FROM uf),
ro AS (SELECT id, bad, product_id NOT IN (SELECT id FROM po WHERE NOT bad)
         OR user_id NOT IN (SELECT id FROM uo WHERE NOT bad) AS lost FROM rf),
vo AS (SELECT id, bad, review_id NOT IN (SELECT id FROM ro WHERE NOT bad AND NOT lost) AS lost FROM vf),
t AS (SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS n, * FROM po
  UNION ALL SELECT 'monitors', (SELECT count(*) FROM monitors), * FROM mo
  UNION ALL SELECT 'cpus', (SELECT count(*) FROM cpus), * FROM co
  UNION ALL SELECT 'gpus', (SELECT count(*) FROM gpus), * FROM go
  UNION ALL SELECT 'monoblocks', (SELECT count(*) FROM monoblocks), * FROM bo
  UNION ALL SELECT 'users', (SELECT count(*) FROM users), * FROM uo
  UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), * FROM ro
  UNION ALL SELECT 'review_revs', (SELECT count(*) FROM review_revs), * FROM vo)
SELECT table_name, any_value(n) AS rows_read, any_value(n) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE bad) AS faulty_rows, count(*) FILTER (WHERE NOT bad AND lost) AS orphaned_rows,
  count(*) FILTER (WHERE NOT bad AND NOT lost) AS published_rows
FROM t GROUP BY table_name
""".replace("{row_rules}", CATALOG_ROW_RULE_AUDIT_SQL)

APPENDED = ("reviews", "review_revs")


def catalogue_with_appends(spark: SparkSession, stored: dict[str, DataFrame], root: str,
                           upto: int | None = None) -> dict[str, DataFrame]:
    """The ``stored`` tables with the reviews and revisions that published runs under ``root`` appended."""
    runs = committed_versions(spark, root)
    if upto is not None:
        runs = runs.filter(F.col("version") <= upto)
    snapshots = [r.snapshot for r in runs.select("snapshot").collect()]  # one per run
    grown = dict(stored)
    for name in APPENDED if snapshots else ():
        added = spark.read.schema(SPECS[name].schema).parquet(*[f"{s}/{name}" for s in snapshots])
        grown[name] = stored[name].unionByName(added)
    return grown


def batch_faults(stored: dict[str, DataFrame], arriving: dict[str, DataFrame]) -> DataFrame:
    """Rules that arriving rows break, judged with the stored rows:
    ``batch_id, table_name, rule, column_name, row_key``.

    A key that several arriving rows hold is a fault of all of them, in whichever batch they came.
    A row may refer to a stored row or to one of its own batch.
    """
    found = []
    for name, rows in arriving.items():
        spec = SPECS[name]

        def faults(bad: DataFrame, rule, column, table=name, key=spec.key) -> DataFrame:
            return bad.select("batch_id", F.lit(table).alias("table_name"), rule.alias("rule"),
                              column.alias("column_name"), F.col(key).cast("string").alias("row_key"))

        broken = rows.withColumn("_v", F.explode(row_rule_findings(spec)))
        found.append(faults(broken, F.col("_v.rule"), F.col("_v.column_name")))
        for rule, columns in [("primary_key", (spec.key,)), *[("unique", u) for u in spec.unique]]:
            held = rows.dropna(subset=list(columns)).groupBy(*columns).count()
            taken = stored[name].select(*columns).join(held, list(columns), "left_semi")
            clash = held.filter("count > 1").select(*columns).unionByName(taken).distinct()
            found.append(faults(rows.join(clash, list(columns), "left_semi"), F.lit(rule), F.lit(",".join(columns))))
        for fk in spec.foreign_keys:
            named = rows.select("batch_id", fk.column).dropna(subset=[fk.column]).distinct()
            known = stored[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            missing = named.join(known, fk.column, "left_anti")
            if fk.parent in arriving:
                own = arriving[fk.parent].select("batch_id", F.col(fk.parent_column).alias(fk.column))
                missing = missing.join(own, ["batch_id", fk.column], "left_anti")
            found.append(faults(rows.join(missing, ["batch_id", fk.column], "left_semi"),
                                F.lit("foreign_key"), F.lit(fk.column)))
    return reduce(DataFrame.unionByName, found).distinct()


def append_review_batches(spark: SparkSession, stored: dict[str, DataFrame], reviews: DataFrame, revs: DataFrame,
                          root: str, now: Column) -> DataFrame:
    """Append batches of new reviews and revisions to the catalogue, each whole or not at all.

    ``stored`` holds the eight catalogue tables; what earlier runs under ``root`` appended counts as
    stored too, so a batch sent again is rejected.  ``reviews`` and ``revs`` carry a ``batch_id``; a
    creation or modification time that is missing takes ``now``.  A batch goes in when none of its
    rows breaks a rule.  Accepted rows of both tables, rejected rows and the reasons are published by
    one commit record, and stored files never change; :func:`catalogue_with_appends` reads the
    catalogue with all appended rows.  Of two runs at once the later to publish fails and can be
    started again.  Returns ``batch_id, review_rows, revision_rows, accepted``.
    """
    version, _ = current_version(spark, root)
    known = catalogue_with_appends(spark, stored, root, version)
    arriving = {name: checkpointed(fill_defaults(rows, SPECS[name], now, nulls=True, keep=("batch_id",)), spark)
                for name, rows in zip(APPENDED, (reviews, revs))}
    snap = new_snapshot_dir(root)
    reasons = write_table(batch_faults(known, arriving), f"{snap}/reasons")
    rejected = reasons.select("batch_id").distinct()
    written = {}
    for name, rows in arriving.items():
        written[name] = rows.join(rejected, "batch_id", "left_anti").select(*SPECS[name].column_names)
        written[f"rejected_{name}"] = rows.join(rejected, "batch_id", "left_semi")
    counts = [rows.groupBy("batch_id").agg(F.count_if(F.lit(name == "reviews")).alias("review_rows"),
                                           F.count_if(F.lit(name == "review_revs")).alias("revision_rows"))
              for name, rows in arriving.items()]
    written["batches"] = (counts[0].unionByName(counts[1]).groupBy("batch_id")
                          .agg(F.sum("review_rows").alias("review_rows"), F.sum("revision_rows").alias("revision_rows"))
                          .join(rejected.withColumn("_rejected", F.lit(True)), "batch_id", "left")
                          .select("batch_id", "review_rows", "revision_rows", F.col("_rejected").isNull().alias("accepted")))
    report = write_tables(written, snap)["batches"]
    commit_snapshot(spark, root, snap, after=version)
    return report
