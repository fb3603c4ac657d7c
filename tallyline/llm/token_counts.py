"""Exact token counts of whole texts for a byte-level BPE tokenizer.

Most pieces into which the tokenizer first splits a text are tokens themselves.  Which vocabulary
strings encode alone as exactly one token is found once, by encoding each of them; a text's pieces
among them count one each, and only the others go through the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that any two Unicode versions may class differently; texts with one go to the library whole.
_UNSETTLED = re.compile("[^\x00-\x1b\x20-ɏ‐-‧€]")
CACHED_PIECES = 1_200_000


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The vocabulary strings that the tokenizer encodes, alone, as one token."""
    decoder = decoders.ByteLevel()
    texts = {decoder.decode([token]) for token in tokenizer.get_vocab(with_added_tokens=False)}
    texts = [t for t in texts if t and "�" not in t]
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return {t for t, e in zip(texts, found, strict=True) if len(e.ids) == 1}


class TokenCounter:
    """Counts tokens as the tokenizer's library does, special strings in texts included."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.whole = dict.fromkeys(whole_tokens(self.tokenizer), 1)
        self.counts = dict(self.whole)

    def merged(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.counts) > CACHED_PIECES:
            self.counts = dict(self.whole)
        plain = [not any(s in t for s in self.special) and (t.isascii() and t.isprintable() or not _UNSETTLED.search(t)) for t in texts]
        split = [self.split(t) if p else () for t, p in zip(texts, plain, strict=True)]
        if new := list({piece for row in split for piece in row if piece not in self.counts}):
            self.counts.update(zip(new, self.merged(new), strict=True))
        rest = iter(self.merged([t for t, p in zip(texts, plain, strict=True) if not p]))
        return [sum(map(self.counts.__getitem__, row)) if p else next(rest) for row, p in zip(split, plain, strict=True)]


@lru_cache(maxsize=1)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """One counter for all tasks that a worker process runs."""
    return TokenCounter(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Bytes (UTF-8) and tokens of every text: doc_id, n_bytes, n_tokens.

    A NULL text reads as empty and has no tokens; repeated rows are counted each; columns other than
    doc_id and text are left behind.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = []
            for lo in range(0, len(texts), 500):
                tokens += counter.count(texts.slice(lo, 500).to_pylist())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch([batch.column(0), sizes, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
