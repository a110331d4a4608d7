"""Joining texts whose sets of word runs overlap: Jaccard similarity by a MinHash forest.

1. Every text gets a MinHash signature of its runs of five words.  Texts with equal sets of
   runs are copies: one class, handled once from here on.
2. Signatures are cut into trees.  In each tree classes are sorted by their part of the
   signature, which makes it a trie: a class shares its longest prefix with a neighbour.
3. Classes that share a whole part are candidates first.  Prefixes are then shortened place by
   place, each time comparing only where the trie branches, until the links found show that the
   target recall is reached.
4. Candidates whose whole signatures agree well enough form groups.  Inside these the exact
   similarity of every two classes is computed.  For that a text is sent on as the runs in which
   it differs from the first text of its group, which are few for near copies; large groups are
   compared block by block, and only counts and one link per class leave a task.

Defined cases: a text of one to four words has itself as its only run; texts without words,
null ones included, are copies of each other; ids may be null or repeated, each row gets its
row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.groups import block_pairs, by_block, connected_components, name_classes, reachable, whole_groups
from vitrina.llm.words import mix, shingles_of, text_slices, words_of
from vitrina.session import checkpointed

TREES, DEPTH = 16, 6
_PLACE = 10  # bits of a place of the signature in a tree's sort key, below four for the tree
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def chance_to_meet(agreement, depth: int):
    """How likely two signatures that agree in this share of places have a common prefix in some tree."""
    return 1 - (1 - agreement**depth)**TREES


def run_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of each text, sorted, and where each text's begin."""
    runs, first = shingles_of(words_of(column), n)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((runs, row))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), np.bool_)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    return runs[new], np.searchsorted(row[new], np.arange(len(first)))


def _signatures(texts: DataFrame, n: int) -> DataFrame:
    """Two fingerprints of each text's set of runs, its sort key in each tree, and a byte of every
    place of its signature, which is enough to compare by."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", most=2 << 20):
            runs, first = run_sets(batch.column("text"), n)
            full = np.flatnonzero(np.diff(first))
            at = first[:-1][full]
            prints = np.zeros((2, batch.num_rows), np.uint64)
            signature = np.full((batch.num_rows, len(_FACTORS)), 2**32 - 1, np.uint32)
            if len(full):
                prints[0, full] = np.add.reduceat(mix(runs), at)
                prints[1, full] = np.add.reduceat(mix(runs ^ np.uint64(0x5BD1E995)), at)
                for k, factor in enumerate(_FACTORS):
                    signature[full, k] = np.minimum.reduceat(((runs * factor) >> np.uint64(32)).astype(np.uint32), at)
            keys = np.tile(np.arange(TREES, dtype=np.uint64), (batch.num_rows, 1))
            for k in range(DEPTH):
                keys = keys << np.uint64(_PLACE) | signature[:, k::DEPTH] & np.uint64(2**_PLACE - 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * TREES),
                                             pa.array(keys.view(np.int64).reshape(-1)))
            short = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(len(_FACTORS)), batch.num_rows, [None, pa.py_buffer(signature.astype(np.uint8))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("same"), *(pa.array(p.view(np.int64)) for p in prints), lists, short],
                names=["id", "same", "print1", "print2", "keys", "short"])

    return texts.mapInArrow(run, f"id {kind}, same long, print1 long, print2 long, keys array<long>, short binary")


def common_places(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading places two sort keys have in common; none in different trees."""
    differ = a.view(np.uint64) ^ b.view(np.uint64)
    return np.sum([differ >> np.uint64(_PLACE * k) == 0 for k in range(DEPTH)], axis=0, dtype=np.int32)


def sorted_tries(classes: DataFrame) -> DataFrame:
    """``node`` and ``key`` once per tree, in order of keys: the tries of all trees side by side.

    ``shared`` is the longest prefix a class shares with any other one, ``next`` that with the
    class after it.
    """
    spark = classes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(classes.select("node", F.explode("keys").alias("key"))
                          .repartitionByRange(parts, "key", "node").sortWithinPartitions("key", "node")
                          .withColumn("part", F.spark_partition_id()), spark)
    # One row per partition: the keys at its edges.
    edges = sorted(tuple(r) for r in placed.groupBy("part").agg(F.min("key"), F.max("key")).collect())
    before = {part: last for (part, *_), (*_, last) in zip(edges[1:], edges)}
    after = {part: first for (part, *_), (_, first, _) in zip(edges, edges[1:])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(node, key, shared, following):
            return pa.RecordBatch.from_arrays([*map(pa.array, (node, key, np.maximum(shared, following), following))],
                                              names=["node", "key", "shared", "next"])

        def at_edge(key, other):
            return np.zeros(1, np.int32) if other is None else common_places(key, np.array([other], np.int64))

        part = None
        for batch in batches:
            if not batch.num_rows:
                continue
            node, key = batch.column("node").to_numpy(), batch.column("key").to_numpy()
            if part is None:
                part = batch.column("part")[0].as_py()
                shared = at_edge(key[:1], before.get(part))
            else:
                node, key = np.append(last[0], node), np.append(last[1], key)
            following = common_places(key[:-1], key[1:])
            shared = np.append(shared, following)
            yield rows(node[:-1], key[:-1], shared[:-1], following)
            last, shared = (node[-1:], key[-1:]), shared[-1:]
        if part is not None:
            yield rows(*last, shared, at_edge(last[1], after.get(part)))

    return placed.mapInArrow(run, "node long, key long, shared int, next int")


def _links_at(tries: DataFrame, classes: DataFrame, depth: int, least: float) -> DataFrame:
    """Links between classes that share ``depth`` places and whose signatures agree in ``least`` of all."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches):
            node, found = table.column("node").to_numpy(), []
            several = np.flatnonzero(np.diff(first) > 1)
            for i, j in zip(first[several].tolist(), first[several + 1].tolist()):
                short = np.frombuffer(b"".join(table.column("short").slice(i, j - i).to_pylist()), np.uint8).reshape(j - i, -1)
                agreement = np.zeros(j - i)  # with the class that each was reached from

                def alike(k, others, short=short, agreement=agreement):
                    agreement[others] = (short[others] == short[k]).mean(1)
                    return agreement[others] >= least

                root = reachable(alike, j - i)
                moved = np.flatnonzero(root != np.arange(j - i))
                found.append((node[i + moved], node[i + root[moved]], agreement[moved]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "agreement"])

    meeting = (tries.filter(F.col("shared") >= depth)
               .select("node", "next", F.shiftrightunsigned("key", _PLACE * (DEPTH - depth)).alias("prefix")))
    if depth < DEPTH:  # where nothing branches off, all have met at a longer prefix
        meeting = meeting.join(meeting.filter(F.col("next") == depth).select("prefix").distinct(), "prefix")
    blocks = block_pairs(checkpointed(meeting, classes.sparkSession), "prefix", "node", most=4096).select("block", "node")
    return by_block(blocks.join(classes.select("node", "short"), "node")).mapInArrow(link, "a long, b long, agreement double")


def _candidates(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links between classes that may be this similar, from ever shorter prefixes.

    The links likeliest to be missed are those just above ``similarity``.  Each one found stands
    for 1 / (its chance to be found) that exist; prefixes are shortened until that accounts for
    no more than ``recall`` allows.
    """
    # A pair of the wanted similarity falls this far below it by chance once in a million times.
    margin = 5 * (similarity * (1 - similarity) / (TREES * DEPTH))**0.5
    tries, links = sorted_tries(classes), None
    for depth in range(DEPTH, 0, -1):
        found = checkpointed(_links_at(tries, classes, depth, similarity - margin), classes.sparkSession)
        links = found if links is None else links.unionByName(found)
        weakest = links.filter(F.col("agreement").between(similarity, similarity + (1 - similarity) / 4))
        seen, exist = weakest.agg(F.count(F.lit(1)), F.sum(1 / chance_to_meet(F.col("agreement"), depth))).first()
        if not seen or seen / exist >= recall:
            break
    return links.select("a", "b")


def _differences(members: DataFrame, n: int, most: int = 1024) -> DataFrame:
    """``size`` of each class's set of runs, and the ``runs`` that only it or the first class of its group has.

    A large group is read in parts, each of which gets the first class's text.
    """
    groups = members.groupBy("component").agg(F.min("node").alias("first"), F.ceil(F.count(F.lit(1)) / most).alias("parts"))
    known = members.join(checkpointed(groups, members.sparkSession), "component")
    columns = ["component", "node", "weight", "text"]
    firsts = known.filter("node = first").select(*columns, F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.lit(0).alias("turn"))
    rows = firsts.unionByName(known.select(*columns, F.pmod(F.xxhash64("node"), "parts").alias("part"), F.lit(1).alias("turn")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.zeros(0, np.uint64)
        for batch in text_slices(batches, "text", most=2 << 20):
            runs, at = run_sets(batch.column("text"), n)
            kept, apart = np.flatnonzero(batch.column("turn").to_numpy()), []
            for k, turn in enumerate(batch.column("turn").to_pylist()):
                own = runs[at[k]:at[k + 1]]
                if turn:
                    apart.append(np.setxor1d(own, base, assume_unique=True))
                else:
                    base = own
            if apart:
                offsets = np.cumsum([0, *map(len, apart)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(apart).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(kept)) for c in columns[:3]), pa.array(np.diff(at)[kept].astype(np.int64)), lists],
                    names=[*columns[:3], "size", "runs"])

    return (rows.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "component", "part")
            .sortWithinPartitions("component", "part", "turn")
            .mapInArrow(run, "component long, node long, weight long, size long, runs array<long>"))


def _overlaps(owner: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
    """How many runs each two of ``n`` sets share; ``owner`` says whose each run is."""
    _, run, count = np.unique(runs, return_inverse=True, return_counts=True)
    shared = count[run] > 1  # a run of one text only overlaps nothing
    owner, run = owner[shared], np.unique(run[shared], return_inverse=True)[1]
    out = np.zeros((n, n), np.float32)
    order = np.argsort(run, kind="stable")
    owner, run = owner[order], run[order]
    width = max(64, (8 << 20) // max(n, 1))
    for low in range(0, int(run[-1]) + 1 if len(run) else 0, width):
        i, j = np.searchsorted(run, [low, low + width])
        held = np.zeros((n, min(width, int(run[-1]) + 1 - low)), np.float32)
        held[owner[i:j], run[i:j] - low] = 1
        out += held @ held.T
    return out


def _verify(members: DataFrame, similarity: float) -> DataFrame:
    """Per class and block: how many texts it is linked to there, and the class it was reached from."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches):
            node, half, weight, size = (table.column(c).to_numpy() for c in ("node", "half", "weight", "size"))
            apart = pc.list_value_length(table.column("runs")).to_numpy().astype(np.int64)
            runs, at = pc.list_flatten(table.column("runs")).to_numpy(), np.concatenate([[0], np.cumsum(apart)])
            found = []
            for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
                if j - i < 2:
                    continue
                own = apart[i:j]
                both = _overlaps(np.repeat(np.arange(j - i), own), runs[at[i]:at[j]], j - i)
                total = size[i:j, None] + size[None, i:j]
                # Runs that only one of the two has are those that set one of them apart from the first text.
                common = (total - (own[:, None] + own[None, :] - 2 * both)) / 2
                linked = (common >= similarity * (total - common) - 1e-3) & (common > 0)
                np.fill_diagonal(linked, False)
                if half[i:j].any():
                    linked &= half[i:j, None] != half[None, i:j]
                root = reachable(lambda k, others, m=linked: m[k, others], j - i)
                found.append((node[i:j], linked @ weight[i:j], node[i + root]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "links", "root"])

    # Blocks are bounded by rows and by the runs they hold.
    blocks = block_pairs(members, "component", "node", most=1024, size=1 + F.size("runs") / 2048)
    return by_block(blocks.select("block", "half", "node", "weight", "size", "runs")).mapInArrow(compare, "node long, links long, root long")


def join_near_copies(texts: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8,
                     recall: float = 0.998) -> DataFrame:
    """One row per text: ``key``, ``class_id``, ``copy_id``, ``n_links`` and ``kept``.

    ``class_id`` is the smallest key that links lead to, ``copy_id`` the smallest key of texts
    with the same runs, ``n_links`` the number of other texts at least this similar.  ``kept``
    is true for one row of each class.  ``text_hash`` tells rows of one key apart.
    """
    spark = texts.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    same = F.xxhash64(body)
    signed = checkpointed(_signatures(texts.select(F.col(key).alias("id"), body.alias("text"), same.alias("same")), words)
                          .withColumn("row", F.monotonically_increasing_id()), spark)
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row", "same", "keys", "short"))
    classes = checkpointed(signed.groupBy("print1", "print2").agg(first.alias("c"), F.count(F.lit(1)).alias("weight"))
                           .select("print1", "print2", "weight", F.col("c.row").alias("node"), "c.id", "c.same", "c.keys", "c.short"), spark)
    grouped = connected_components(_candidates(classes, similarity, recall))
    wanted = checkpointed(classes.select("node", "weight", F.col("id").alias("id2"), F.col("same").alias("same2")).join(grouped, "node"), spark)
    found = (texts.select(F.col(key).alias("id"), body.alias("text"), same.alias("same"))
             .join(wanted, (F.col("same") == F.col("same2")) & F.col("id").eqNullSafe(F.col("id2")))
             .select("component", "node", "weight", "text").dropDuplicates(["node"]))
    apart = checkpointed(_differences(checkpointed(found, spark), words), spark)
    linked = checkpointed(_verify(apart, similarity), spark)
    return name_classes(signed.drop("keys", "short"), classes.drop("same", "keys", "short"), linked,
                        ["print1", "print2"], "same").withColumnsRenamed({"id": key, "same": "text_hash"})


def drop_near_copies(texts: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``texts`` with one row of each class of near copies; options as for :func:`join_near_copies`."""
    kept = (join_near_copies(texts, key, text, **options).filter("kept")
            .select(F.col(key).alias("_key"), F.col("text_hash").alias("_kept_hash")))
    hashed = texts.withColumn("_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return (hashed.join(kept, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_kept_hash")), "left_semi")
            .dropDuplicates([key, "_hash"])  # repeated rows have the same id and text
            .select(texts.columns))
