"""Pairs of records whose texts are alike in two columns, found without comparing all.

Texts are close when one turns into the other by at most a share of the longer one's length in
single-character edits.  Of two texts within ``k`` edits, cut the shorter into parts, of which
the first and the last may hold one edit each and the others none: at ``k - 1`` parts, at least
one stands so in the longer text, at most a few places off.  Records therefore meet on a part:
the shorter text offers its parts, the longer looks for them at the places where they may stand.
Where shorter texts of several lengths would have the same part, it is looked for only once.

A part that very many records share, such as that of a common name, would bring all of them
together.  There records meet only if a part of their second text matches too.
"""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed


@lru_cache(maxsize=100_000)
def _parts(length: int, k: int) -> list[tuple[int, int, bool]]:
    """Start, length and whether an edit is allowed of nearly equal parts of a text; ``k`` edits can't spoil all."""
    edited = min((k + 1) // 2, 2)
    count = k + 1 - edited
    parts, at = [], 0
    for i in range(count):
        free = i == 0 and edited > 0 or i == count - 1 and edited > 1
        size = (length - edited + i) // count + free
        parts.append((at, size, free))
        at += size
    return parts


def _without_one(text: str) -> set[str]:
    """``text`` less any one character.  The starts (or ends) of two texts share one if an edit parts them."""
    return {text[:c] + text[c + 1:] for c in range(len(text))}


def offered_parts(text: str, percent: int) -> list[str]:
    """The parts of ``text`` for every number of edits that a partner as long or longer allows."""
    length = len(text)
    longest = length * 100 // (100 - percent)
    return [f"{k}:{i}:{found}" for k in range(length * percent // 100, longest * percent // 100 + 1)
            for i, (at, size, free) in enumerate(_parts(length, k))
            for found in (_without_one(text[at:at + size]) if free else [text[at:at + size]])]


def sought_parts(text: str, percent: int) -> list[str]:
    """The parts that a text as long as ``text`` or shorter may share with it."""
    k = len(text) * percent // 100
    keys = set()
    for length in range(len(text) - k, len(text) + 1):
        longer = len(text) - length
        for i, (at, size, free) in enumerate(_parts(length, k)):
            if free:
                found = _without_one(text[:size] if i == 0 else text[len(text) - size:])
            else:
                # With so many edits before it and the others after it, a part can't have moved further.
                before = i + (k > 0)
                first = max(0, at - before, at + longer - (k - before))
                last = min(len(text) - size, at + before, at + longer + (k - before))
                found = {text[p:p + size] for p in range(first, last + 1)}
            keys |= {f"{k}:{i}:{part}" for part in found}
    return sorted(keys)


def letters(text: str) -> int:
    """The different characters of ``text`` as bits, several sharing one.  An edit takes away one at most."""
    return sum(1 << c for c in {ord(c) % 63 for c in text})


def close_pairs(records: DataFrame, key: str, first: str, second: str, percent: int,
                crowded: int = 5_000) -> DataFrame:
    """``a``, ``b`` (the smaller and the larger ``key``), ``first_distance`` and ``second_distance`` of
    all pairs of records whose texts ``first`` and ``second`` are both close.

    ``percent`` must be below 50.  ``key`` is unique; records with a NULL text are in no pair.
    Parts of ``first`` that more than ``crowded`` records offer whose texts are equally long are matched
    together with one of ``second``; that stores some hundred rows for each such record, so few parts
    should need it.
    """
    if not 0 <= percent < 50:
        raise ValueError("percent must be from 0 to 49")
    spark = records.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = checkpointed(records.select(F.col(key).alias("id"), F.col(first).alias("x"), F.col(second).alias("y")).dropna()
                         .withColumn("letters", F.udf(letters, "long", useArrow=True)("y")), spark)
    offers, seeks = (F.udf(partial(keys, percent=percent), "array<string>", useArrow=True) for keys in (offered_parts, sought_parts))

    def tagged(parts: Column, tag: str) -> Column:
        # Each row sent has one, so they are short; should two parts share a number, the texts are still compared.
        return F.transform(parts, lambda s: F.xxhash64(F.lit(tag), s))

    offered = texts.withColumn("part", F.explode(tagged(offers("x"), "x")))
    sought = texts.withColumn("part", F.explode(tagged(seeks("x"), "x")))
    busy = checkpointed(offered.groupBy("part", F.length("x")).count().filter(F.col("count") > crowded)
                        .select("part").distinct(), spark)

    def twice_keyed(side: DataFrame, left: Column, right: Column) -> DataFrame:
        # The second text may be the shorter one in either record, so each offers and seeks.
        return (side.join(busy, "part", "left_semi")
                .withColumn("other", F.explode(F.concat(tagged(left, "l"), tagged(right, "r")))))

    row = texts.columns

    def met(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        # Comparing takes long for the size of the rows, so they go to a fixed number of tasks.
        return (left.toDF(*[f"{c}_l" for c in row], *keys).repartition(tasks, *keys)
                .join(right.toDF(*[f"{c}_r" for c in row], *keys).repartition(tasks, *keys), [*keys]).drop(*keys))

    few = met(offered.join(busy, "part", "left_anti").select(*row, "part"), sought, "part")
    many = met(*(twice_keyed(side, *parts).select(*row, "part", "other")
                 for side, parts in ((offered, (offers("y"), seeks("y"))), (sought, (seeks("y"), offers("y"))))), "part", "other")

    def within(edits: Column, column: str) -> Column:
        return edits * 100 <= F.greatest(F.length(f"{column}_l"), F.length(f"{column}_r")) * percent

    # Quick to tell, and true of all close texts.  The first texts are alike already: they share a part.
    left, right = F.col("letters_l"), F.col("letters_r")
    alike = within(F.greatest(F.bit_count(left.bitwiseAND(F.bitwise_not(right))), F.bit_count(right.bitwiseAND(F.bitwise_not(left)))), "y")

    return (few.unionByName(many).filter("id_l != id_r")
            .filter(alike & within(F.levenshtein("x_l", "x_r"), "x") & within(F.levenshtein("y_l", "y_r"), "y"))
            .select(F.least("id_l", "id_r").alias("a"), F.greatest("id_l", "id_r").alias("b"),
                    F.levenshtein("x_l", "x_r").alias("first_distance"), F.levenshtein("y_l", "y_r").alias("second_distance"))
            .distinct())
