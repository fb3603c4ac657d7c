"""Find benchmark items that leaked into documents, also with their parts reordered.

Five-word seeds that a document shares with an item start the comparison.  Greedy string tiling then
marks the longest common word run, next the longest run of words that are still free on both sides,
and so on down to the seed length.  The share of an item's words under such tiles tells a leak.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.text_batches import WORD_CHARACTERS, shingles, slices, words

SEED_WORDS = 5
LEAKED_SHARE = 0.5
#: Items are held in memory in blocks of about this many characters; each block is a pass over the documents.
BLOCK_CHARACTERS = 50_000_000
_FILTER_BITS = 22


@dataclass
class Items:
    """A block of items: their words, and every seed in order of its hash with item and position."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray
    near: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], width: int = SEED_WORDS) -> Items:
        kept, held, seeds, item, at = [], [], [], [], []
        for key, text in zip(ids, texts, strict=True):
            for part in slices(pa.array([text], pa.string())):
                found = words(part, WORD_CHARACTERS)
                if len(found.hash) >= width:
                    own = shingles(found, width)[0]
                    seeds.append(own)
                    item.append(np.full(len(own), len(kept)))
                    at.append(np.arange(len(own)))
                    kept.append(key)
                    held.append(found.hash)
        joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((seeds, np.uint64), (item, np.int64), (at, np.int64))]
        order = np.argsort(joined[0], kind="stable")
        near = np.zeros(1 << _FILTER_BITS, bool)
        near[joined[0] >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(kept, held, *[x[order] for x in joined], near)


def tiles(doc: np.ndarray, item: np.ndarray, shared: list[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping common runs as (length, place in the document, place in the item).

    ``shared`` has the places of all common seeds.  Ties go to the earlier place in the document.
    """
    runs, ends = [], {}
    for i, j in sorted(shared):
        start = ends.pop((i, j), None) or (i, j)
        ends[i + 1, j + 1] = start
    for (i, j), (a, b) in ends.items():
        length = i - a + width - 1
        runs.append((-length, a, b))
    heapq.heapify(runs)
    free, left, found = np.ones(len(item), bool), np.ones(len(doc), bool), []
    while runs:
        length, a, b = heapq.heappop(runs)
        length = -length
        open_here = left[a : a + length] & free[b : b + length]
        if open_here.all():
            left[a : a + length] = free[b : b + length] = False
            found.append((length, a, b))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_here, [False]])))
        for s, e in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if e - s >= width:
                heapq.heappush(runs, (s - e, a + s, b + s))
    return found


def overlaps(docs: DataFrame, items: Items, width: int = SEED_WORDS) -> DataFrame:
    """Tiles between every document and every item of a block that share a seed."""
    block = docs.sparkSession.sparkContext.broadcast(items)
    tile = pa.list_(pa.struct([("words", pa.int64()), ("doc_word", pa.int64()), ("item_word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, WORD_CHARACTERS)
                seeds, first = shingles(found, width)
                hits = np.flatnonzero(items.near[seeds >> np.uint64(64 - _FILTER_BITS)])
                lo, hi = np.searchsorted(items.seeds, seeds[hits], "left"), np.searchsorted(items.seeds, seeds[hits], "right")
                rows = np.searchsorted(first, hits, "right") - 1
                shared = defaultdict(list)
                for i, row, a, b in zip(*(x[hi > lo].tolist() for x in (hits, rows, lo, hi)), strict=True):
                    for k in range(a, b):
                        shared[row, int(items.item[k])].append((i - int(first[row]), int(items.at[k])))
                made = []
                for (row, item), places in shared.items():
                    of_doc, of_item = found.hash[found.first[row] : found.first[row + 1]], items.words[item]
                    laid = tiles(of_doc, of_item, places, width)
                    marked = sum(t[0] for t in laid)
                    made.append((part.lo + row, items.ids[item], len(of_item), marked, marked / len(of_item), [dict(zip(("words", "doc_word", "item_word"), t, strict=True)) for t in laid]))
                columns = list(zip(*made, strict=True)) or [()] * 6
                kinds = [pa.int64()] * 4 + [pa.float64(), tile]
                at, *rest = map(pa.array, columns, kinds)
                yield pa.record_batch([batch.column(0).take(at), *rest], ["doc_id", "item_id", "item_words", "matched_words", "coverage", "tiles"])

    schema = "doc_id long, item_id long, item_words long, matched_words long, coverage double, tiles array<struct<words long, doc_word long, item_word long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = LEAKED_SHARE, width: int = SEED_WORDS) -> DataFrame:
    """Items of ``benchmark(item_id, text)`` of which a document holds at least ``share`` of the words.

    Returns doc_id, item_id, item_words, matched_words, coverage and the tiles.  Words are runs of
    letters, digits and characters beyond ASCII, A-Z read as a-z.  Items and documents with fewer than
    ``width`` words, or NULL, match nothing; repeated rows are each reported.
    """
    size = benchmark.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARACTERS))
    result = None
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select(F.col("item_id").cast("long"), "text").collect()
        found = overlaps(docs, Items.of([r[0] for r in rows], [r[1] for r in rows], width), width).where(F.col("coverage") >= share)
        result = found if result is None else result.union(found)
    return result
