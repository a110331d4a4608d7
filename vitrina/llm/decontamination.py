"""Finding test items inside training texts, also when they were edited or paraphrased.

1. The items' word runs are the possible seeds.  A first pass counts in how many texts each
   strays: occurs without another run of its item beside it.  Copies of an item, edited or not,
   hold several of its runs and so don't count against any.
2. Runs that stray much more than their neighbours, as runs of everyday words do, are common; the
   others are rare.  Rare runs are seeds.  So are the common ones among those that side by side
   make up the item, but only together: one alone says nothing.
3. A second pass finds the seeds in every whole text and aligns the words around them with the
   item (Smith-Waterman), so changed, added and dropped words only lower the score.

Texts never leave their task.  Items are sent to the tasks in blocks of bounded size, each
block against all texts, so there may be any number of items.

Defined cases: null and empty texts and items match nothing; an item shorter than a seed is its
own only seed; repeated items are reported under each id; repeated texts are reported each, and so
is every copy of an item within a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.groups import numbered
from vitrina.llm.words import Words, shingles_of, text_slices, words_of

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1


def _runs(items: DataFrame, item: str, text: str) -> DataFrame:
    """Item, place and hash of every word run of every item, with the item's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = words_of(batch.column("text"))
            runs, first = shingles_of(words, SEED_WORDS)
            lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))
                     for at, values in ((words.first, words.hash), (first, runs))]
            yield pa.RecordBatch.from_arrays([batch.column("item"), *lists], names=["item", "words", "runs"])

    kind = items.schema[item].dataType.simpleString()
    return (items.select(F.col(item).alias("item"), F.col(text).alias("text"))
            .mapInArrow(run, f"item {kind}, words array<long>, runs array<long>").filter(F.size("words") > 0))


def _blocks(rows: DataFrame, per_block: int) -> Iterator[pa.Table]:
    """The rows in blocks small enough to send to every task."""
    numbered = rows.withColumn("_block", F.floor(F.col("_n") / per_block))
    for block in range((rows.agg(F.max("_n")).first()[0] or 0) // per_block + 1):
        yield numbered.filter(F.col("_block") == block).drop("_block").toArrow()


def _strays(texts: DataFrame, text: str, listed: DataFrame, per_block: int) -> DataFrame:
    """Of each run that occurs: the texts that hold it with no other run of its item beside it."""
    runs = listed.select("_n", F.size("words").alias("length"),
                         F.transform("runs", lambda run, k: F.struct(run.alias("run"), k.alias("place"), F.lit(True).alias("rare"))).alias("seeds"))
    counted = None
    for block in _blocks(runs, per_block):
        shared = texts.sparkSession.sparkContext.broadcast(block)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seeds = Seeds(shared.value)
            size = len(seeds.of)
            strays, seen = np.zeros(size, np.int64), np.zeros(size, np.bool_)
            for batch in text_slices(batches, text):
                row, seed, _, passage = seeds.hits(words_of(batch.column(text)))
                if not len(row):
                    continue
                seen[seed] = True
                _, group = np.unique(np.stack([row, seeds.of[seed], passage]), axis=1, return_inverse=True)
                place, group = seeds.place[seed], group.reshape(-1)
                low, high = np.full(group.max() + 1, place.max()), np.zeros(group.max() + 1, np.int64)
                np.minimum.at(low, group, place)
                np.maximum.at(high, group, place)
                # Runs that share a word are no company for each other.
                alone = np.maximum(high[group] - place, place - low[group]) < SEED_WORDS
                strays += np.bincount(np.unique(row[alone] * size + seed[alone]) % size, minlength=size)
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [shared.value.column("_n").combine_chunks().take(pa.array(seeds.of[found])), pa.array(seeds.place[found]), pa.array(strays[found])],
                names=["_n", "place", "strays"])

        part = texts.select(text).mapInArrow(count, "_n long, place long, strays long").groupBy("_n", "place").agg(F.sum("strays").alias("strays"))
        counted = part if counted is None else counted.unionByName(part)
    return counted


def _lookup(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` that are among the sorted ``wanted``, and which one each is."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    likely = np.zeros(1 << 20, np.bool_)  # a quick look before the exact one
    likely[(wanted >> np.uint64(44)).astype(np.int64)] = True
    place = np.flatnonzero(likely[(values >> np.uint64(44)).astype(np.int64)])
    k = np.minimum(np.searchsorted(wanted, values[place]), len(wanted) - 1)
    hit = wanted[k] == values[place]
    return place[hit], k[hit]


class Seeds:
    """The seeds of a block of items, sorted to be looked up in texts."""

    def __init__(self, block: pa.Table):
        lists = block.column("seeds").combine_chunks()
        runs, place, rare = (pc.struct_field(pc.list_flatten(lists), c).to_numpy(zero_copy_only=False) for c in ("run", "place", "rare"))
        runs = runs.view(np.uint64)
        order = np.argsort(runs, kind="stable")
        self.length = block.column("length").to_numpy().astype(np.int64)
        self.of = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)[order]
        self.place = place.astype(np.int64)[order]
        self.rare = rare.astype(np.bool_)[order]
        self.wanted, self.first = np.unique(runs[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(runs)))

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """One hit for each item that shares a run: text, seed, where the item would start, and passage.

        Hits that put the item at about the same place are in one passage.
        """
        found, first = shingles_of(words, SEED_WORDS)
        at, k = _lookup(found, self.wanted)
        each = np.repeat(np.arange(len(at)), self.count[k])
        seed = self.first[k][each] + np.arange(len(each)) - np.repeat(np.cumsum(self.count[k]) - self.count[k], self.count[k])
        row = np.searchsorted(first, at[each], "right") - 1
        begin = at[each] - first[row] - self.place[seed]
        return row, seed, begin, begin // (self.length[self.of[seed]] // 4 + 2)

    def telling(self, row: np.ndarray, seed: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Which hits are of a rare seed, or beside another one that puts the item at about the same place."""
        order = np.lexsort((begin, self.of[seed], row))
        text, item, at, place = row[order], self.of[seed][order], begin[order], self.place[seed][order]
        beside = ((text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (place[1:] != place[:-1])
                  & (at[1:] - at[:-1] <= self.length[item[1:]] // 4 + 2))
        out = self.rare[seed]
        out[order[1:][beside]] = out[order[:-1][beside]] = True
        return out


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman for many pairs at once: best score, and the passage words it spans.

    Each row of ``passages`` is compared with the same row of ``items``; 0 and 1 pad them.
    """
    n, width = passages.shape
    score = np.zeros((n, width + 1), np.int32)
    begin = np.tile(np.arange(width + 1, dtype=np.int32), (n, 1))
    best, first, last = np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n, np.int32)
    step = GAP * np.arange(width + 1, dtype=np.int32)
    rows = np.arange(n)
    for k in range(items.shape[1]):
        across = score[:, :-1] + np.where(passages == items[:, k:k + 1], MATCH, MISMATCH)
        down = score[:, 1:] + GAP
        new = np.zeros_like(score)
        new[:, 1:] = np.maximum(np.maximum(across, down), 0)
        start = np.tile(np.arange(width + 1, dtype=np.int32), (n, 1))
        start[:, 1:] = np.where(new[:, 1:] == 0, start[:, 1:], np.where(across >= down, begin[:, :-1], begin[:, 1:]))
        # Skipping passage words: the best earlier cell of the row less the words skipped.
        level = new - step
        top = np.maximum.accumulate(level, axis=1)
        source = np.maximum.accumulate(np.where(level == top, np.arange(width + 1), 0), axis=1)
        score, begin = top + step, np.take_along_axis(start, source, 1)
        at = score.argmax(1)
        better = score[rows, at] > best
        best = np.where(better, score[rows, at], best)
        first, last = np.where(better, begin[rows, at], first), np.where(better, at, last)
    return best, first, last


def separate(copies: list[tuple]) -> list[tuple]:
    """The best of ``copies`` (text, item, score, first word, words) that don't lie mostly within a better one."""
    kept: dict[tuple, list[tuple]] = {}
    for copy in sorted(copies, key=lambda c: (c[0], c[1], -c[2], c[3])):
        better = kept.setdefault(copy[:2], [])
        first, size = copy[3:]
        if all(2 * (min(first + size, f + n) - max(first, f)) <= min(size, n) for *_, f, n in better):
            better.append(copy)
    return [copy for found in kept.values() for copy in found]


def find_leaks(texts: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", least_score: float = 0.5, stretch: int = 6, seeds_per_block: int = 500_000) -> DataFrame:
    """Passages of ``texts`` that copy an item: ``key``, ``item``, ``score``, ``first_word``, ``n_words``.

    ``score`` is 1 for a whole copy and falls with every difference; pairs under ``least_score``
    are left out.  A text with several copies of an item has a row for each.  How much a run strays
    is judged among ``stretch`` neighbouring runs.
    """
    spark = texts.sparkSession
    listed = numbered(_runs(items, item, item_text))
    per_block = max(1, seeds_per_block // 64)
    placed = listed.select("_n", F.posexplode("runs").alias("place", "run"))
    nearby = Window.partitionBy("_n", F.floor(F.col("place") / stretch))
    seeds = (placed.join(_strays(texts, text, listed, per_block), ["_n", "place"]).withColumn("_least", F.min("strays").over(nearby))
             .withColumn("rare", F.col("strays") <= 4 * F.col("_least") + 4)
             .filter((F.col("place") % SEED_WORDS == 0) | F.col("rare"))
             .groupBy("_n").agg(F.collect_list(F.struct("run", "place", "rare")).alias("seeds")))
    chosen = listed.join(seeds, "_n").select("item", "words", F.size("words").alias("length"), "seeds")
    kind, id_kind = items.schema[item].dataType.simpleString(), texts.schema[key].dataType.simpleString()
    schema = f"key {id_kind}, item {kind}, score double, first_word long, n_words long"
    found = None
    for block in _blocks(numbered(chosen), per_block):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = shared.value.combine_chunks()
            words = [np.array(w, np.int64).view(np.uint64) for w in table.column("words").to_pylist()]
            seeds = Seeds(table)
            length = seeds.length
            ids = table.column("item")
            for batch in text_slices(batches, "text"):
                text_words = words_of(batch.column("text"))
                row, seed, begin, passage = seeds.hits(text_words)
                if not len(row):
                    continue
                telling = seeds.telling(row, seed, begin)
                row, seed, begin, passage = row[telling], seed[telling], begin[telling], passage[telling]
                which = seeds.of[seed]
                _, opened = np.unique(np.stack([row, which, passage]), axis=1, return_index=True)
                row, which, begin = row[opened], which[opened], begin[opened]
                rows = []
                by_length = np.argsort(length[which], kind="stable")
                for part in np.array_split(by_length, len(by_length) // 256 + 1):
                    if not len(part):
                        continue
                    longest = int(length[which[part]].max())
                    margin = longest // 2 + 4
                    width = longest + 2 * margin
                    beyond = np.arange(width) - margin
                    places = begin[part, None] + beyond
                    total = np.diff(text_words.first)[row[part], None]
                    own = length[which[part], None]
                    inside = (places >= 0) & (places < total) & (beyond >= -own // 2 - 4) & (beyond < own + own // 2 + 4)
                    passages = np.where(inside, text_words.hash[np.where(inside, places + text_words.first[row[part], None], 0)], 0)
                    padded = np.ones((len(part), longest), np.uint64)
                    for i, w in enumerate(which[part]):
                        padded[i, :length[w]] = words[w]
                    best, start, end = align(passages, padded)
                    score = best / (MATCH * length[which[part]])
                    for i in np.flatnonzero(score >= least_score):
                        rows.append((int(row[part[i]]), int(which[part[i]]), float(score[i]),
                                     int(places[i, 0] + start[i]), int(end[i] - start[i])))
                if out := separate(rows):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array([r[0] for r in out])),
                         pa.chunked_array(ids.take(pa.array([r[1] for r in out]))).combine_chunks(),
                         *(pa.array([r[c] for r in out]) for c in (2, 3, 4))],
                        names=["key", "item", "score", "first_word", "n_words"])

        part = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"key": key, "item": item})
