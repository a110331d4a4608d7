"""Which columns of a table determine which others.

A set of columns determines another column when adding that column doesn't give more different
combinations of values.  Sets are tried from small to large, and a set is left out for a column
that one of its subsets already determines.  All counts that one size needs are taken in a
single pass over the table; the number of sets depends on the table's columns only.  What follows
from earlier counts isn't counted: a key with more columns has as many combinations as there are
different rows, and a column that others of a set determine adds none to it.  Each set counted
sends its values across the cluster, so long texts are told apart by their SHA-256 digests.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def with_short_texts(df: DataFrame) -> DataFrame:
    """``df`` with texts as bytes: their own up to 31, else the 32 of their digest.  Equal ones stay equal, others differ."""
    return df.withColumns({f.name: F.when(F.octet_length(f.name) < 32, F.col(f.name).cast("binary"))
                           .otherwise(F.unhex(F.sha2(f.name, 256)))
                           for f in df.schema.fields if isinstance(f.dataType, StringType)})


def count_combinations(df: DataFrame, sets: list[frozenset[str]]) -> dict[frozenset[str], int]:
    """How many different combinations of values ``df`` has in each of ``sets``, in one pass.  NULLs equal each other."""
    # A struct is never NULL, so combinations with NULLs count as well.
    row = df.agg(*[F.count_distinct(F.struct(*sorted(s))).alias(str(k)) for k, s in enumerate(sets)]).first()
    return dict(zip(sets, row))


def smallest_determinants(df: DataFrame) -> dict[str, list[frozenset[str]]]:
    """For each column the smallest sets of other columns that determine it: no subset does too.

    NULLs equal each other.  Repeated rows make no difference.
    """
    columns, df = df.columns, with_short_texts(df)
    every = frozenset(columns)
    found: dict[str, list[frozenset[str]]] = {c: [] for c in columns}
    counts = count_combinations(df, list(dict.fromkeys([*(frozenset([c]) for c in columns), every])))
    counts[frozenset()] = min(1, counts[every])

    def as_many(s: frozenset[str]) -> frozenset[str]:
        """A set known to have as many combinations as ``s``: all columns if ``s`` holds a key, else the
        part of ``s`` that determines the rest of it."""
        if any(known <= s and n == counts[every] for known, n in counts.items()):
            return every
        for c in sorted(s):
            if any(known <= s - {c} for known in found[c]):
                return as_many(s - {c})
        return s

    for size in range(len(columns)):
        tried = [(frozenset(s), c) for s in combinations(columns, size) for c in columns
                 if c not in s and not any(known <= set(s) for known in found[c])]
        same = {s: as_many(s) for given, c in tried for s in (given, given | {c})}
        if needed := sorted(set(same.values()) - set(counts), key=sorted):
            counts |= count_combinations(df, needed)
        for given, c in tried:
            if counts[same[given]] == counts[same[given | {c}]]:
                found[c].append(given)
    return found


def determined_by(given: frozenset[str], determinants: dict[str, list[frozenset[str]]]) -> set[str]:
    """All columns that ``given`` determines, itself included."""
    known = set(given)
    while more := {c for c, sets in determinants.items() if c not in known and any(s <= known for s in sets)}:
        known |= more
    return known


def smallest_keys(determinants: dict[str, list[frozenset[str]]]) -> list[frozenset[str]]:
    """The smallest sets of columns that determine all others."""
    keys: list[frozenset[str]] = []
    for size in range(len(determinants) + 1):
        keys += [frozenset(s) for s in combinations(determinants, size)
                 if not any(k <= set(s) for k in keys) and len(determined_by(frozenset(s), determinants)) == len(determinants)]
    return keys
