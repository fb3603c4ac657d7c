"""Pack documents into training sequences of a fixed token length, with as few sequences as possible.

Documents are tokenised, closed with an end token and, only where longer than a sequence, cut into
pieces.  The pieces are dealt at random to groups of bounded size.  Each group starts from a best-fit
packing and then improves it by local search: it moves a piece, exchanges one for one or two for one,
always from an emptier sequence to a fuller one, so the sum of squared fills grows until sequences
run empty.  The least filled sequence of every group is packed again with those of the other groups.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.text_batches import slices
from tallyline.sources.tables import shared_folder, stored

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 50_000
#: Fuller sequences that the search tries to improve with one emptier sequence before it gives up.
TRIED_TARGETS = 200
CACHED_WORDS = 350_000
#: Texts are taken in slices of about this size; the larger it is, the fewer words come again in another one.
SLICE_BYTES = 4 << 20
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of lower-cased, white-space separated words, as little-endian 32-bit integers.

    For a tokenizer that lower-cases, drops white space and never joins across it, the ids of a text
    are those of its words in order.  A letter word followed by punctuation marks is two such
    units.  The first ``CACHED_WORDS`` words stay known; they hold the frequent ones.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Words of lower-case letters only need to be merged; the other steps take longer than that.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _of_letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of lower-case letters: merged joined together, and cut where a token ends a word."""
        found = {}
        for k in range(0, len(words), 500):
            part = words[k : k + 500]
            ids = np.array(self.merger.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                found.update((w, data[a:b]) for w, a, b in zip(part, [0, *ends], ends, strict=False))
        return found

    def learned(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words."""
        stems = {}
        for word in words:
            stem = word.rstrip(string.punctuation)
            marks = word[len(stem) :]
            lower = stem.lower()
            # The tokenizer composes accents first, and lower-cases a capital sigma alike in all places.
            if lower.isalpha() and (word.isascii() or ("\u03a3" not in word and is_normalized("NFC", word))):
                stems[word] = lower, marks
        ids = self._of_letters(list({stem for stem, _ in stems.values()}))
        after = {marks: self._encoded(marks) for marks in {marks for _, marks in stems.values()}}
        found = {word: ids[stem] + after[marks] for word, (stem, marks) in stems.items() if stem in ids}
        found.update((word, self._encoded(word)) for word in words if word not in found)
        return found

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end among them."""
        lowered = pc.ascii_lower(texts)
        # Special tokens are recognised only as written, so texts that may hold one keep their case.
        for special in self.special:
            lowered = pc.if_else(pc.match_substring(lowered, special), texts, lowered)
        split = pc.ascii_split_whitespace(lowered)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        known = list(map(self.get, distinct))
        if unknown := [at for at, ids in enumerate(known) if ids is None]:
            new = self.learned([distinct[at] for at in unknown])
            for at in unknown:
                known[at] = new[distinct[at]]
            if len(self) < CACHED_WORDS:
                self.update(new)
        # Each word's ids lie somewhere in ``pool``; ``at`` walks through them in the order of the texts.
        pool, codes = np.frombuffer(b"".join(known), "<u4"), words.indices.to_numpy()
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        counts = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(lengths) - lengths)[codes] - ends[:-1], counts)
        return pool[at], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One store of known words for all tasks that a worker process runs."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_token: int = END_TOKEN, size: int = SEQUENCE_TOKENS, ids: bool = False) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` into pieces of at most ``size`` tokens.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers); with ``ids`` also the token ids.  A NULL or empty text is the end token alone.
    Repeated rows give repeated pieces.  Other columns are left behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for part in slices(texts, SLICE_BYTES):
                rows = []
                found, bounds = known.of(texts.slice(part.lo, part.hi - part.lo))
                for key, a, b in zip(batch.column(0).slice(part.lo, part.hi - part.lo).to_pylist(), bounds, bounds[1:], strict=False):
                    own = found[a:b].tobytes() + end
                    for k, at in enumerate(range(0, len(own), 4 * size)):
                        cut = own[at : at + 4 * size]
                        rows.append((key, k, at // 4, len(cut) // 4, zlib.crc32(cut), np.frombuffer(cut, "<u4") if ids else None))
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][: 5 + ids]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + ids]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=False)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that still holds it; bins list positions."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[i]
        if fits := rooms >> need:
            room = need + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(i)
        if left := room - need:
            by_room.setdefault(left, []).append(at)
            rooms |= 1 << left
    return bins


def _transfer(source: list[int], target: list[int], room: int, lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """Pieces to give to a fuller bin and to take back, so that the fuller one gains; None if there are none."""
    for x in source:
        if lengths[x] <= room:
            return [x], []
    held = sorted(target, key=lambda y: lengths[y])
    for y in held:
        for x in source:
            if 0 < lengths[x] - lengths[y] <= room:
                return [x], [y]
    small = sorted(source, key=lambda x: lengths[x])[:50]
    for y in held:
        for i, a in enumerate(small):
            for b in small[i + 1 :]:
                gain = lengths[a] + lengths[b] - lengths[y]
                if gain > room:
                    break
                if gain > 0:
                    return [a, b], [y]
    return None


def improved(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty bins by transfers from emptier to fuller ones.

    Every transfer raises the sum of squared fills, so the search ends; it stops early once no
    packing could use fewer bins.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = math.ceil(sum(fill) / size)
    used = len(bins)
    underfull = sorted((k for k in range(len(bins)) if fill[k] < size), key=lambda k: -fill[k])
    while used > least and len(underfull) > 1:
        s = underfull.pop()
        moved = True
        while moved and bins[s]:
            moved = False
            for t in sorted(underfull, key=lambda k: fill[k])[:TRIED_TARGETS]:
                if fill[t] < fill[s] or fill[t] == size:
                    continue
                while bins[s] and (found := _transfer(bins[s], bins[t], size - fill[t], lengths)):
                    give, take = found
                    bins[s] = [i for i in bins[s] if i not in give] + take
                    bins[t] = [i for i in bins[t] if i not in take] + give
                    gain = sum(lengths[i] for i in give) - sum(lengths[i] for i in take)
                    fill[s] -= gain
                    fill[t] += gain
                    moved = True
        used -= not bins[s]
    return [b for b in bins if b]


def _packer(size: int, level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = improved(best_fit(lengths, size), lengths, size)
        number, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        fills = []
        for k, held in enumerate(bins):
            at = 0
            for i in sorted(held):
                number[i], offset[i] = k, at
                at += lengths[i]
            fills.append(at)
        rows["sequence_id"] = (level << 56) + (int(rows["part"].iloc[0]) << 20) + number
        rows["offset"] = offset
        rows["open"] = (number == int(np.argmin(fills))) & (min(fills) < size)
        return rows.drop(columns="part")

    return pack


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece a sequence and its place there.

    ``pieces`` has doc_id, piece, start, length (at most ``size``) and ids_crc32, as given by
    ``token_pieces``.  Returns these with sequence_id and offset; pieces of a sequence lie gapless from
    offset 0.  An empty table gives an empty result.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    folder = shared_folder(pieces.sparkSession, "packing")
    rows, done = stored(pieces.select(columns), f"{folder}/pieces"), None
    before = math.inf
    for level in count():
        parts = math.ceil(rows.count() / group_pieces)
        if not parts and done is not None:
            break
        # Groups that fit one sequence each leave everything open; then all is closed as it is.
        last, before = parts <= 1 or parts >= before, parts
        # Dealt by row, since ids may be NULL or repeated.
        dealt = rows.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(level)), F.lit(max(parts, 1))))
        placed = stored(dealt.groupBy("part").applyInPandas(_packer(size, level), f"{_PLACED}, open boolean"), f"{folder}/{level}")
        closed = placed if last else placed.where(~F.col("open"))
        done = closed.drop("open") if done is None else done.unionByName(closed.drop("open"))
        if last:
            break
        rows = placed.where("open").select(columns)
    return done


def packed_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack ``docs(doc_id, text)``; see ``token_pieces`` and ``packed``."""
    return packed(token_pieces(docs, tokenizer_file, size=size), size)


def sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, from pieces with ids and their layout."""
    placed = pieces.select("doc_id", "piece", "ids").join(layout.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
