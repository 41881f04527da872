import itertools
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airshed.llm.bpe import read_ranks
from airshed.llm.packing import Encoder, best_fit, fewest_sequences, pack, token_pieces


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    return Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(folder):
    return Encoder(read_ranks(f"{folder}/byte_bpe_50k.tiktoken"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\x85", "　", "a", "Tree", "'s", "12", "é", "!", "<|endoftext|>", "<|end", "中文", "\x1c"])))
def test_encodes_like_the_tokenizer(encoder, tokenizer, parts):
    text = "".join(parts)
    assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_hold_all_tokens(spark, folder, tokenizer):
    texts = [(1, None), (2, ""), (3, "one two three four five six seven eight nine"), (4, "a b c"), (4, "a b c"), (None, "x")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, length int, piece string")
    rows = token_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=4).collect()
    expected = []
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        edges = [0, *range((len(ids) - 1) % 4 + 1, len(ids) + 1, 4)]
        expected += [(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert {r["length"] for r in rows if r["piece"] > 0} == {4}


def _fewest(lengths, capacity):
    """By trying all ways to share the pieces out."""
    for n in range(1, len(lengths) + 1):
        for places in itertools.product(range(n), repeat=len(lengths)):
            if max(np.bincount(places, lengths)) <= capacity:
                return n
    return 0


def test_bounds_never_exceed_the_fewest_sequences():
    pick = random.Random(2)
    met = 0
    for _ in range(60):
        lengths = np.array([pick.randint(1, 12) for _ in range(pick.randint(1, 6))])
        fewest, bound = _fewest(lengths, 12), fewest_sequences(lengths, 12)
        assert bound <= fewest <= best_fit(lengths, 12)[0].max() + 1
        met += bound == fewest
    assert met > 50


def _check(rows, capacity):
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        at = 0
        for row in own:
            assert row["offset"] == at
            at += row["length"]
        assert at <= capacity


@pytest.mark.parametrize("most", [100, 60, 20])
def test_groups_exchange_what_does_not_fill_sequences(spark, most):
    pick = random.Random(4)
    lengths = [pick.randint(1, most) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    rows = pack(pieces, capacity=100, group_pieces=750).collect()
    assert sorted((r["id"], r["length"]) for r in rows) == list(enumerate(lengths))
    _check(rows, 100)
    used = len({r["sequence_id"] for r in rows})
    together = best_fit(np.array(lengths), 100)[0].max() + 1
    assert used <= 1.015 * together


def test_repeated_pieces_and_no_pieces(spark):
    pieces = spark.createDataFrame([(1, 5)] * 4 + [(2, 10)] * 2, "id long, length long")
    rows = pack(pieces, capacity=10).collect()
    _check(rows, 10)
    assert len(rows) == 6 and len({r["sequence_id"] for r in rows}) == 4
    assert pack(pieces.where("false")).count() == 0
