"""Group near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Each permutation is evaluated once over a set and gives
two signature values, its minimum and its maximum.  Documents that agree on a whole band of values
share a bucket and are candidates; candidates are linked only if their full sets are similar enough.

Equal sets are merged first.  In every bucket, all documents are then compared with the few that have
most in common with others, which connects a bucket of very many near copies at a few comparisons for
each.  Only pairs that are still in different components after that are compared directly, so no link
that could join two components is missed.

Before any two full sets are brought together, the joins compare their parity sketches: bit k tells
whether a set has an odd number of members whose hash falls in part k.  Every bit in which two sketches
differ stands for at least one member that only one of the sets has, so the number of such bits rules
out dissimilar pairs without ever losing a similar one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.components import connected
from tallyline.llm.text_batches import mixed, shingles, slices, words
from tallyline.sources.tables import shared_folder, stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
PERMUTATIONS = 60
#: Values in a band.  24 bands of 5 miss a pair of similarity 0.8 once in ten thousand times.
BAND_VALUES = 5
#: Documents of each bucket with which all others in it are compared first.
LEADERS = 4
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 16


@lru_cache(maxsize=1)
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    return random.integers(0, 2**31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 2**32, (n, 1), np.uint32)


def signature(members: np.ndarray, permutations: int = PERMUTATIONS) -> np.ndarray:
    """Minima, then maxima, of a non-empty set of 64-bit hashes under each permutation."""
    factor, shift = _permutations(permutations)
    short = (members >> np.uint64(32)).astype(np.uint32)
    low = high = None
    for at in range(0, len(short), 8192):
        values = factor * short[None, at : at + 8192] + shift
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        least, most = values.min(axis=1), values.max(axis=1)
        low, high = (least, most) if low is None else (np.minimum(low, least), np.maximum(high, most))
    return np.concatenate([low, high])


def bands(values: np.ndarray, size: int = BAND_VALUES) -> np.ndarray:
    """One 64-bit key for each band of a signature; keys of different bands differ."""
    rows = values.astype(np.uint64).reshape(-1, size)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for k in range(size):
        key = mixed(key + rows[:, k])
    return key


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for part in slices(texts):
        found, first = shingles(words(part), width)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(found[a:b])


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Size, fingerprint and band keys of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for members in _sets(batch.column(1), width):
                if len(members):
                    prints = members.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(members))
                    rows.append((len(members), *np.array(prints).view(np.int64).tolist(), bands(signature(members)).view(np.int64)))
                else:
                    rows.append((0, 0, 0, None))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())]
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_shingles", "sum", "xor", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, sum long, xor long, bands array<long>")


def sketch(members: np.ndarray) -> np.ndarray:
    """Parity of the number of members in each part of the hash range, as signed 64-bit words."""
    parts = 64 * SKETCH_WORDS
    part = (members >> np.uint64(65 - parts.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=parts) & 1).astype(bool)).view(np.int64)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Each document's sorted shingle hashes, as bytes, with their number and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(m.tobytes(), len(m), sketch(m)) for m in _sets(batch.column(1), width)]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            kinds = [pa.binary(), pa.int64(), pa.list_(pa.int64())]
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], ["id", "members", "size", "sketch"])

    return docs.mapInArrow(run, "id long, members binary, size long, sketch array<long>")


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for pairs below ``percent``; ``a`` and ``b`` name structs with size and sketch."""
    differ = [F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_WORDS)]
    return (100 + percent) * reduce(add, differ) <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    joined = np.sort(np.concatenate([x, y]), kind="stable")
                    both = int(np.count_nonzero(joined[1:] == joined[:-1]))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = {side: sets.select(F.col("id").alias(side), F.col("members").alias(f"{side}_members")) for side in "ab"}
    # Only sets that some pair names are shuffled to meet the other side.
    of["a"] = of["a"].join(pairs.select("a"), "a", "left_semi")
    return pairs.join(of["b"], "b").join(of["a"], "a").select("a", "b", "a_members", "b_members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Each document's group of near duplicates: doc_id, n_shingles, component_id, kept.

    Words are runs of anything but ASCII white space, A-Z read as a-z; a document with fewer than
    ``width`` words is one shingle.  ``component_id`` is the smallest doc_id reachable over links, and
    ``kept`` marks that document.  NULL and blank texts have no shingles and no links.  Rows repeated
    under one doc_id share a component.
    """
    folder = shared_folder(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(signatures(docs, width), f"{folder}/signatures")
    key = ["n_shingles", "sum", "xor"]
    copied = signed.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copied = stored(copied.where("n > 1").drop("n"), f"{folder}/copies")
    members = signed.join(copied, key, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("id"), "bands")
    sets = members.where("doc_id = id and n_shingles > 0")

    rows = sets.select("id", F.explode("bands").alias("bucket"))
    shared = stored(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/buckets")
    rows = stored(rows.join(shared, "bucket").distinct(), f"{folder}/rows")
    # Documents near the middle of a family meet most others, so they share the fullest buckets.
    meets = stored(rows.groupBy("id").agg(F.sum("n").alias("met")), f"{folder}/candidates")
    texts = docs.join(meets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = stored(shingle_sets(texts, width), f"{folder}/sets")
    known = meets.join(full.select("id", F.struct("size", "sketch").alias("brief")), "id")
    rows = stored(rows.select("bucket", "id").join(known, "id"), f"{folder}/sketched")

    in_bucket = Window.partitionBy("bucket").orderBy(F.desc("met"), "id")
    leads = rows.withColumn("place", F.row_number().over(in_bucket)).where(F.col("place") <= LEADERS)
    leads = stored(leads.select("bucket", F.col("id").alias("a"), F.col("brief").alias("a_brief")), f"{folder}/leads")
    pairs = rows.select("bucket", F.col("id").alias("b"), F.col("brief").alias("b_brief")).join(leads, "bucket")
    pairs = pairs.where("a <> b").where(may_be_similar("a_brief", "b_brief", percent))
    # Pairs are written first: if they are few, the full sets need not be shuffled to meet them.
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"{folder}/pairs")
    links = stored(similar(pairs, full, percent), f"{folder}/links")
    groups = stored(connected(links, f"{folder}/components"), f"{folder}/groups")

    grouped = rows.join(groups, "id", "left").select("bucket", "id", "brief", F.coalesce("component", "id").alias("component"))
    grouped = stored(grouped, f"{folder}/grouped")
    parted = grouped.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    parted = stored(parted.where(F.col("n") > LEADERS + 1).where("low < high").select("bucket"), f"{folder}/parted")
    here = grouped.join(parted, "bucket")
    other = here.select("bucket", F.col("id").alias("a"), F.col("component").alias("other"), F.col("brief").alias("a_brief"))
    here = here.withColumnsRenamed({"id": "b", "brief": "b_brief"})
    pairs = here.join(other, "bucket").where("a < b and component <> other").where(may_be_similar("a_brief", "b_brief", percent))
    pairs = stored(pairs.select("a", "b").distinct(), f"{folder}/other-pairs")
    rest = stored(similar(pairs, full, percent), f"{folder}/rest")
    if not rest.isEmpty():
        groups = stored(connected(links.union(rest), f"{folder}/all-components"), f"{folder}/all-groups")

    members = members.select("doc_id", "n_shingles", "id")
    component = F.coalesce("component", "id")
    return members.join(groups, "id", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
