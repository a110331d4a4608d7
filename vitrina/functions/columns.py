"""Column expressions shared by the jobs.

All of them compile to Spark built-ins, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 62 characters random tokens and passwords are drawn from, in this order.
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def ts_text(col: str | Column) -> Column:
    """A zone-free time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session's time zone."""
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    fraction = F.when(F.instr(text, ".") > 0, F.substring_index(text, ".", -1)).otherwise("")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))


def ts_literal(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def parse_ts_param(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def in_year(col: str | Column, year: int) -> Column:
    """``col`` lies in ``[year-01-01, (year+1)-01-01)``.

    Written as a half-open range rather than ``year(col) = year`` so the
    bounds reach the Parquet scan as pushed filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_literal(f"{year:04d}-01-01 00:00:00")) & (c < ts_literal(f"{year + 1:04d}-01-01 00:00:00"))


def rounded_mean(total: str, count: str) -> Column:
    """Mean of integers rounded half away from zero, exactly.

    ``total`` and ``count`` name integral columns.  Integer ``div`` keeps every
    step exact, so 0.49996 stays 0 and 2.5 becomes 3, where a decimal average
    would first round to four places.
    """
    return F.expr(
        f"CASE WHEN {count} > 0 THEN "
        f"sign({total}) * ((abs(CAST({total} AS BIGINT)) * 2 + {count}) div ({count} * 2)) END"
    ).cast("long")


def sha256_hex(col: str | Column) -> Column:
    """Unsalted SHA-256 of the UTF-8 bytes as 64 lower-case hex digits; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c, 256)


def keyed_hash(seed: int, *parts: Column) -> Column:
    """A 64-bit hash of ``(seed, parts...)``: the same inputs give the same draw on
    any partitioning or retry, unlike ``rand(seed)``."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), *parts)


def random_alnum(seed: int, key: Column, length: int, stream: str = "token") -> Column:
    """A string of ``length`` characters from :data:`ALPHANUMERIC`, each drawn
    independently per key and position with equal weight.

    ``stream`` separates uses of one seed: a password and a token drawn for
    the same account with the same seed are unrelated.
    """
    if length is None or int(length) < 0:
        raise ValueError(f"token length must be a non-negative integer, got {length!r}")
    length = int(length)
    if length == 0:
        return F.lit("")
    alphabet = F.lit(ALPHANUMERIC)
    return F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda i: alphabet.substr(
            F.pmod(keyed_hash(seed, F.lit(stream), key.cast("string"), i), F.lit(62)).cast("int") + 1,
            F.lit(1)),
    ), "")


def uniform_instant(seed: int, key: Column, start: _dt.datetime, end: _dt.datetime) -> Column:
    """An instant drawn uniformly from ``[start, end)`` at microsecond precision, keyed by ``key``."""
    if start > end:
        raise ValueError(f"range start {start} is later than its end {end}")
    span_us = (end - start) // _dt.timedelta(microseconds=1)
    offset = F.pmod(keyed_hash(seed, key.cast("string"), F.lit("instant")), F.lit(max(span_us, 1)))
    return F.timestamp_add("MICROSECOND", offset, ts_literal(start))


# Accepted layouts of an uploaded modification time, with the zone name dropped:
#   "2024-05-03 13:31:32.186799 MSK"  hours, minutes, seconds, microseconds
#   "2024-05-03 31:32.186799 MSK"     minutes and seconds only; the hour is 0
#   "2024-05-03 13:31:32"             whole seconds
_FULL = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{6}) MSK\z"
_MIN_SEC = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}\.\d{6}) MSK\z"
_SECONDS = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\z"


def parse_upload_time(text: Column) -> Column:
    """Convert an uploaded time text to ``timestamp_ntz``; NULL when it has no
    accepted layout or names an impossible date or time."""
    canonical = (F.when(text.rlike(_FULL), F.regexp_replace(text, _FULL, "$1 $2"))
                 .when(text.rlike(_MIN_SEC), F.regexp_replace(text, _MIN_SEC, "$1 00:$2"))
                 .when(text.rlike(_SECONDS), text))
    # try_cast rejects impossible fields (month 13, minute 61, 30 February) with NULL.
    return canonical.try_cast("timestamp_ntz")


def parse_decimal_id(text: Column) -> Column:
    """A decimal id after trimming spaces: optional minus sign and digits that
    fit a 64-bit integer; NULL otherwise."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^-?[0-9]+\z"), trimmed.try_cast("long"))
