"""Exact token counts of whole texts, however long.

A huge text is encoded in chunks that overlap. Two neighbouring chunks are
spliced in their overlap, at a place where both have a token boundary and which
no piece of the vocabulary can span: merges never cross such a place, so the
tokens on either side are those of the whole text. If the overlap has no such
place, it is widened.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import ship_package

#: Characters in a chunk and in the overlap of two; longer texts are chunked.
CHUNK = 32_768
OVERLAP = 256


class ChunkCounter:
    """Counts tokens with a sentencepiece model, given as bytes."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i))
        #: Adjacent characters inside some piece; only between them can a merge happen.
        self.inside = {pair for piece in pieces for pair in zip(piece, piece[1:])}

    def count(self, texts: list[str]) -> list[int]:
        long = [i for i, t in enumerate(texts) if len(t) > self.chunk]
        counts = [len(ids) for ids in self.model.encode(["" if len(t) > self.chunk else t for t in texts], num_threads=1)]
        for i in long:
            counts[i] = self.count_long(texts[i])
        return counts

    def count_long(self, text: str) -> int:
        total, begin, splice = 0, 0, 0
        end, starts = self._starts(text, 0, self.chunk)
        while end < len(text):
            wide = self.overlap
            while True:
                following = max(end - wide, begin + 1)
                next_end, next_starts = self._starts(text, following, following + max(self.chunk, 2 * wide))
                place = self._common_boundary(text, starts, next_starts, max(following, splice), end)
                if place is not None:
                    break
                if following == begin + 1:  # the overlap is the whole chunk: extend it to the right
                    end, starts = self._starts(text, begin, end + wide)
                    if end == len(text):
                        return total + int((starts >= splice).sum())
                wide *= 2
            total += int(((starts >= splice) & (starts < place)).sum())
            begin, end, starts, splice = following, next_end, next_starts, place
        return total + int((starts >= splice).sum())

    def _starts(self, text: str, begin: int, end: int) -> tuple[int, np.ndarray]:
        """Where the tokens of text[begin:end] start in the text."""
        end = min(end, len(text))
        spans = self.model.encode(text[begin:end], return_type="offset_mapping")["offsets"]
        return end, np.array([start for start, _ in spans], np.int64) + begin

    def _common_boundary(self, text: str, left: np.ndarray, right: np.ndarray, after: int, before: int) -> int | None:
        shown = lambda c: "▁" if c == " " else c
        both = np.intersect1d(left[(left > after) & (left < before)], right)
        middle = (after + before) / 2
        for place in sorted(both.tolist(), key=lambda p: abs(p - middle)):
            if (shown(text[place - 1]), shown(text[place])) not in self.inside:
                return place
        return None


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Token counts of each row of ``docs`` (doc_id, text), without begin, end
    or added special tokens: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). A null counts as an empty text, which has no
    tokens. Repeated rows are counted each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        counter = ChunkCounter(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n = pa.array(counter.count(texts), pa.int64())
            n_bytes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": n_bytes, "n_tokens": n})

    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path)
