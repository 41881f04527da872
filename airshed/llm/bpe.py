"""Byte-level BPE encoding and decoding with higher-order functions.

Each text is split into words by the tokenizer's pattern. A word's bytes are
folded: in every step the adjacent pair of pieces with the lowest rank is merged,
until no pair has a rank. The ranks are a literal in the plan. That is done for the
most frequent distinct words of the corpus, and the tasks that put the texts
together look their ids up; they fold only rare words themselves. Decoding
joins the binary pieces.

In the plan, bytes are held as strings of the characters U+0000 to U+00FF, one for each byte
(ISO-8859-1), so that string functions and map lookups work on them.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm.text import let, prepare, tidy
from airshed.session import shared_dir

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

#: Frequent distinct words that are encoded once and whose ids every task holds:
#: at most this many, and none longer than WORD_CHARS, which bounds their size at
#: any size of the corpus.
COMMON_WORDS = 300_000
WORD_CHARS = 64

#: Distinct words that a task counts before it passes the counts on.
GATHERED_WORDS = 1_000_000

#: Rare words whose ids a task keeps at hand.
RARE_WORDS = 200_000

#: Bytes from which on a word's pairs are kept in a heap.
LONG_WORD = 256

_NONE = 1 << 60
_LATIN = "ISO-8859-1"


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a .tiktoken file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


class HashedMap:
    """A map whose lookups take the same time at any size: an array of small
    maps, of which a checksum of the key picks one."""

    def __init__(self, table: Column, size: int):
        self.table, self.size = table, size

    def get(self, key: Column) -> Column:
        return F.element_at(F.get(self.table, (F.crc32(key) % self.size).cast("int")), key)


def with_map(items: dict[str, int | str], value_type: str, use) -> Column:
    """``use(map)`` for a HashedMap of ``items``, which stands in the plan as one literal."""
    size = max(1, len(items) // 2)
    table: list[dict] = [{} for _ in range(size)]
    for key, value in items.items():
        table[zlib.crc32(key.encode()) % size][key] = value
    literal = F.from_json(F.lit(json.dumps(table, ensure_ascii=False)), f"array<map<string,{value_type}>>")
    return let(literal, lambda t: use(HashedMap(t, size)))


def encode_word(word: Column, ranks: HashedMap) -> Column:
    """The ids of one word, comma-joined. ``word`` holds its bytes as characters.

    The fold's state is the pieces, the rank of each adjacent pair (null: none)
    and the place of the lowest rank. A merge looks up only the two pairs that
    it makes.
    """

    def state(parts: Column, found: Column) -> Column:
        return let(found, lambda f: F.struct(parts.alias("parts"), f.alias("ranks"), F.array_position(f, F.array_min(f)).cast("int").alias("at")))

    def merge(s: Column, _: Column) -> Column:
        return F.when(s["at"].isNull(), s).otherwise(let(F.concat(F.get(s["parts"], s["at"] - 1), F.get(s["parts"], s["at"])), lambda new: join(s, new)))

    def join(s: Column, new: Column) -> Column:
        parts, found, at = s["parts"], s["ranks"], s["at"]
        left = F.transform(F.slice(parts, F.greatest(at - 1, F.lit(1)), F.least(at - 1, F.lit(1))), lambda p: ranks.get(F.concat(p, new)))
        right = F.transform(F.slice(parts, at + 2, F.lit(1)), lambda p: ranks.get(F.concat(new, p)))
        rest = F.size(parts)
        return state(
            F.concat(F.slice(parts, F.lit(1), at - 1), F.array(new), F.slice(parts, at + 2, rest)),
            F.concat(F.slice(found, F.lit(1), F.greatest(at - 2, F.lit(0))), left, right, F.slice(found, at + 2, rest)),
        )

    chars, size = F.split(word, ""), F.length(word)
    pairs = F.transform(F.sequence(F.lit(1), size - 1), lambda i: ranks.get(F.substring(word, i, F.lit(2))))
    folded = F.aggregate(
        F.sequence(F.lit(2), size), state(chars, pairs), merge, lambda s: F.array_join(F.transform(s["parts"], lambda p: ranks.get(p).cast("string")), ",")
    )
    return F.coalesce(ranks.get(word).cast("string"), F.when(size > 1, folded))


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same fold for one rare word, inside a task."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _fold_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    found = [ranks.get(a + b, _NONE) for a, b in zip(parts, parts[1:])]
    while found and (low := min(found)) != _NONE:
        i = found.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del found[i]
        if i:
            found[i - 1] = ranks.get(parts[i - 1] + parts[i], _NONE)
        if i < len(found):
            found[i] = ranks.get(parts[i] + parts[i + 1], _NONE)
    return [ranks[p] for p in parts]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The fold with a heap of the pairs' ranks, so that the time of a merge hardly
    grows with the word. Pieces are known by where they begin."""
    end, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))  # before[len(word)] is the last piece
    pairs = [(ranks[pair], i, i + 2) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, i, stop = heappop(pairs)
        middle = end[i]
        if not middle or middle == len(word) or end[middle] != stop:
            continue  # one of the two has been merged since
        end[i], end[middle], before[stop] = stop, 0, i
        for begin, stop in ((before[i], stop), (i, end[stop] if stop < len(word) else 0)):
            if begin >= 0 and stop and (rank := ranks.get(word[begin:stop])) is not None:
                heappush(pairs, (rank, begin, stop))
    return [ranks[word[i:stop]] for i, stop in enumerate(end) if stop]


def _count_words(batches):
    """(word, n) of each word in a task's texts; passed on whenever many have gathered."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(w for w in _SPLIT.findall(text or "") if len(w) <= WORD_CHARS)
            if len(counts) > GATHERED_WORDS:
                yield _counted(counts)
                counts.clear()
    yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


def common_words(docs: DataFrame, ranks: dict[bytes, int], most: int = COMMON_WORDS) -> pa.Table:
    """(word, ids) of about the ``most`` most frequent distinct words, ids comma-joined. As
    an Arrow table they take a tenth of the driver's memory that Python strings would.

    How frequent these are is read from a histogram of all words' counts, so words are
    never sorted. Of those in the last class, a share is taken by their hash.
    """
    shared_dir(docs.sparkSession)
    counts = docs.select("text").mapInArrow(tidy(_count_words), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.select("word", F.floor(F.log2("n") * 16).alias("class")).checkpoint()
    last, share = -1, 0.0
    for last, n in sorted(counts.groupBy("class").count().collect(), reverse=True):
        share = min(1.0, most / n)
        most -= n
        if most <= 0:
            break
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)
    top = counts.where((F.col("class") > last) | ((F.col("class") == last) & drawn)).select("word")
    top = top.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    by_chars = {piece.decode(_LATIN): rank for piece, rank in ranks.items()}
    ids = with_map(by_chars, "int", lambda m: encode_word(F.decode(F.encode("word", "UTF-8"), _LATIN), m))
    return top.select("word", ids.alias("ids")).toArrow()


def _encoder(docs: DataFrame, ranks: dict[bytes, int], most: int):
    """What a task does to batches of ``docs`` to add their ids."""
    shared = docs.sparkSession.sparkContext.broadcast((common_words(docs, ranks, most), ranks))

    def encode(batches):
        words, ranks = shared.value
        known = dict(zip(*(column.to_pylist() for column in words.select(["word", "ids"]).columns)))

        @lru_cache(RARE_WORDS)
        def fold(word: str) -> str:
            return ",".join(map(str, fold_word(word.encode(), ranks)))

        def ids(words: list[str]) -> str:
            return ",".join([known.get(w) or fold(w) for w in words])

        for batch in batches:
            texts = [ids(_SPLIT.findall(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "ids"])

    return encode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], most: int = COMMON_WORDS) -> DataFrame:
    """Adds ``ids`` to ``docs``: the token ids of ``text``, comma-joined, as a
    byte-level BPE tokenizer with these ranks gives them without special tokens.

    A null or empty text has none (the empty string). Words of any length are encoded
    whole. Repeated rows are encoded each, other columns pass through; one named ids is
    replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("ids")
    return docs.mapInArrow(tidy(_encoder(docs, ranks, most)), T.StructType([*docs.schema.fields, T.StructField("ids", T.StringType())]))


def decode_ids(ids: Iterable[str], ranks: dict[bytes, int]) -> Iterator[bytes]:
    """The bytes that each string of comma-joined token ids stands for."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        table[rank] = piece
    joined, lengths = np.frombuffer(b"".join(table), np.uint8), np.array([len(p) for p in table])
    starts = np.cumsum(lengths) - lengths
    for tokens in ids:
        numbers = np.fromstring(tokens, np.int64, sep=",")
        size = lengths[numbers]
        shift = starts[numbers] - (np.cumsum(size) - size)
        yield joined[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


def token_round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Encodes and decodes all documents; digests of the ids and of the bytes
    that come back show that nothing is lost."""
    return round_trip(spark.read.parquet(f"{root}/documents.parquet"), ranks_path)


def round_trip(docs: DataFrame, ranks_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 (SHA-256 in hex of the
    comma-joined ids and of the decoded bytes) for each row of ``docs``, and the
    ids themselves if asked for."""
    prepare(docs.sparkSession)
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches):
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            shown = {"ids": batch.column("ids")} if with_ids else {}
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([i.count(",") + 1 if i else 0 for i in ids], pa.int64()),
                    "ids_sha256": [hashlib.sha256(i.encode()).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(b).hexdigest() for b in decode_ids(ids, shared.value)],
                    **shown,
                }
            )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    encode = _encoder(docs, ranks, COMMON_WORDS)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    # One after the other in the same worker, so that the ids are not passed around.
    return docs.mapInArrow(tidy(lambda batches: digest(encode(batches))), f"{schema}, ids string" if with_ids else schema)
