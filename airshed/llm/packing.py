"""Packing of tokenised documents into sequences of a fixed length.

Documents are dealt over groups of bounded size, and each group is packed by
best-fit decreasing. Dual-feasible functions give a number of sequences that no
packing of the group can undercut. A group that needs no more is finished, but for its
emptiest sequence; the others keep only their full sequences. The rest is exchanged,
whole sequences at a time. What a group received is packed anew if that takes fewer
sequences than before.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.bpe import PATTERN, read_ranks
from airshed.operators.joins import materialize
from airshed.session import ship_package

CAPACITY = 1024

#: Pieces in a group, about.
GROUP_PIECES = 16_384

#: Times that groups pack, counting the first. Every exchange leaves fewer pieces;
#: what is still open after the last one stays as it is packed.
ROUNDS = 5

#: Marks the end of a text. Where it stands in a text, it is that token too.
END = "<|endoftext|>"

#: All white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_BEFORE_WORD = re.compile(f"[{_SPACE}](?=[{_SPACE}][^{_SPACE}])")


class Encoder:
    """Encodes texts by the ranks of a byte-level vocabulary, as its tokenizer does.

    The tokenizer's pattern looks ahead to leave the last of several spaces to the
    word after them, which is slow. Here texts are cut at those places first, and
    a pattern without that part is used.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pattern = PATTERN.replace(r"|\s+(?!\S)", "")
        self.encoding = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([len(ranks)], np.uint32)

    def encode(self, text: str) -> np.ndarray:
        ids = [x for part in text.split(END) for x in (self.end, *self._parts(part))]
        return ids[1] if len(ids) == 2 else np.concatenate(ids[1:])

    def _parts(self, text: str) -> list[np.ndarray]:
        cuts = [0, *(m.end() for m in _SPACE_BEFORE_WORD.finditer(text)), len(text)]
        return [self.encoding.encode_to_numpy(text[a:b]) for a, b in zip(cuts, cuts[1:])]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """The pieces of each row of ``docs`` (doc_id, text): its tokens and ``end_id``,
    cut into pieces of ``capacity`` tokens if there are more, the first of which may
    be shorter. Returns doc_id, piece (from 0), start (tokens before it), length and
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers).

    A null text counts as empty and still has its end. Repeated rows have pieces each;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def cut(batches):
        encoder = Encoder(ranks.value)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(i, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = {"piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc}
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(doc)), **columns})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) of each piece and its place there, when the longest
    piece comes first and each goes where the least space is left over."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    spaces: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the space left in them
    some, used = 0, 0  # the bits of the spaces that some sequence has
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = some >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            own = spaces[space].pop()
            if not spaces[space]:
                some ^= 1 << space
        else:
            space, own, used = capacity, used, used + 1
        sequence[at], offset[at] = own, capacity - space
        if space > length:
            spaces[space - length].append(own)
            some |= 1 << (space - length)
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of the pieces can undercut.

    A dual-feasible function maps lengths so that pieces that fit into one sequence
    still do; the mapped lengths' total, in sequences, is then such a bound. Tried
    are those that round pieces longer than capacity - e up to a whole sequence and
    those shorter than e down to nothing, and those that round to k-ths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    below, filled = np.cumsum(counts) - counts, np.cumsum(counts * size) - counts * size  # of the shorter pieces
    e = np.arange(capacity // 2 + 1)
    long = capacity - e + 1
    below, filled = np.append(below, len(lengths)), np.append(filled, lengths.sum())
    bounds = [len(lengths) - below[long] - (filled[e] - filled[long]) // capacity]
    for k in range(1, 32):
        share, rest = np.divmod((k + 1) * size, capacity)
        mapped = np.where(rest == 0, k * size, share * capacity)  # in parts of k * capacity
        bounds.append([-(-int((counts * mapped).sum()) // (k * capacity))])
    return int(max(np.concatenate(bounds)))


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Deals ``pieces``, whose long column length is from 1 to ``capacity``, to as few
    sequences as it can: the pieces with sequence_id and offset, the place in the
    sequence, without gaps from 0. Further columns pass through; columns named
    sequence_id, offset and is_open are replaced. Each piece is a row of its own, also
    if rows are equal. Without pieces there are no rows.
    """
    ship_package(pieces.sparkSession)
    numbered = pieces.drop("sequence_id", "offset", "is_open").withColumn("sequence_id", F.monotonically_increasing_id())
    written = materialize(numbered.withColumn("offset", F.lit(0).cast("long")), "pieces")
    # A sequence is named after one of its pieces, which needs no count of all.
    done, left = [written.where(F.col("length") >= capacity)], written.where(F.col("length") < capacity)
    fields = written.withColumn("is_open", F.lit(True)).schema

    def repack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths, before = table.column("length").to_numpy(), table.column("sequence_id").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        names = np.unique(before)
        if sequence.max() + 1 < len(names):
            own = names[sequence]
        else:
            own, offset = before, table.column("offset").to_numpy()
        sequences, at = np.unique(own, return_inverse=True)
        filled = np.bincount(at, lengths)
        if len(sequences) > fewest_sequences(lengths, capacity):
            goes_on = filled < capacity
        else:
            goes_on = (np.arange(len(filled)) == filled.argmin()) & (filled < capacity)
        columns = {"sequence_id": own, "offset": offset, "is_open": goes_on[at]}
        for name, values in columns.items():
            i = table.schema.get_field_index(name)
            table = table.set_column(i, name, pa.array(values))
        return table

    for turn in range(rounds):
        groups = -(-left.count() // group_pieces)
        if not groups:
            break
        dealt = left.withColumn("is_open", F.lit(True)).groupBy(F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)))
        packed = materialize(dealt.applyInArrow(repack, fields), "packed")
        last = groups == 1 or turn == rounds - 1
        done.append((packed if last else packed.where("not is_open")).drop("is_open"))
        if last:
            break
        left = packed.where("is_open").drop("is_open")
    return reduce(DataFrame.unionByName, done)


def packed_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """All documents, packed into sequences of 1024 tokens."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(spark.read.parquet(f"{root}/documents.parquet"), path))
