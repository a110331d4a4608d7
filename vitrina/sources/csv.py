"""Typed CSV ingestion, bound by position.

Source files carry one header line whose names may differ from the schema,
so columns are bound by position: the file is read with an all-string
schema of the table's column names, then each column is converted.

Spark's CSV defaults would lose data silently, so the reader pins them:

* a bare empty field is NULL, a quoted ``""`` is the empty string (the
  reader marks it with a random text, new for each load, that conversion turns back));
* doubled quotes escape a quote, and quoted line breaks stay in the value
  (``multiLine``; a file then is read by one task, so drops should come as
  many files rather than one huge one);
* ``FAILFAST`` with every column read, so a row with too few or too many
  fields fails the load.

Conversion is strict: a value that cannot be converted fails the job with
``raise_error`` instead of becoming NULL.  Booleans are ``0``/``1``;
timestamps are ``yyyy-MM-dd HH:mm:ss.SSSSSS MSK`` (also minutes and seconds
only, ``yyyy-MM-dd mm:ss.SSSSSS MSK``, or whole seconds), the zone name
dropped rather than converted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.columns import parse_upload_time, ts_text
from vitrina.schema import TableSpec

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_raw_csv(spark: SparkSession, path: str, spec: TableSpec, empty: str = "") -> DataFrame:
    """The file's rows as text, bound to ``spec``'s columns by position; ``empty`` stands for ``""``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    return spark.read.options(**CSV_OPTIONS, emptyValue=empty).schema(schema).csv(path)


def _fail(table: str, column: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{table}.{column}: cannot convert "), F.coalesce(text, F.lit(""))))


def convert_column(text: Column, dtype: T.DataType, table: str, column: str, empty: str = "") -> Column:
    """Strict conversion of one text column to ``dtype``; NULL stays NULL."""
    text = F.when(text == empty, F.lit("")).otherwise(text)
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        value = F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    elif isinstance(dtype, T.TimestampNTZType):
        value = parse_upload_time(text)
    else:
        value = text.try_cast(dtype)
    return F.when(text.isNull(), F.lit(None).cast(dtype)) \
        .when(value.isNull(), _fail(table, column, text).cast(dtype)).otherwise(value)


def load_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read and convert one table's CSV drop; any bad field or row fails the job."""
    empty = f"\u0001{uuid.uuid4().hex}"
    raw = read_raw_csv(spark, path, spec, empty)
    return raw.select(*[convert_column(F.col(c), t, spec.name, c, empty).alias(c) for c, t in spec.columns])


def fill_defaults(df: DataFrame, spec: TableSpec, now: Column, nulls: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Add each defaulted column the source omitted, set to the batch time ``now``.

    A column that is present but NULL stays NULL, and so fails the not-null check, unless
    ``nulls`` says that the source leaves out single values by sending NULL.  ``keep`` names
    columns to carry along with the table's own.
    """
    for col in spec.defaulted:
        if col not in df.columns:
            df = df.withColumn(col, now.cast("timestamp_ntz"))
        elif nulls:
            df = df.withColumn(col, F.coalesce(col, now.cast("timestamp_ntz")))
    return df.select(*keep, *spec.column_names)


def write_csv_drop(df: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Write ``df`` in the drop format :func:`load_csv` reads: header line,
    booleans as 0/1, timestamps with the ``MSK`` suffix, NULL as a bare empty
    field and the empty string as ``""``.  No file has more than ``rows_per_file``
    rows, since one task reads a whole file."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "1").when(~c, "0")
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.concat(ts_text(c), F.lit(" MSK"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    (df.select(*cols).write.mode("errorifexists")
     .options(maxRecordsPerFile=rows_per_file, header="true", quote='"', escape='"', emptyValue='""', nullValue="", encoding="UTF-8",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))
