import os
import random

import pytest
import sentencepiece

from airshed.llm.tokens import ChunkCounter, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunks_give_the_tokens_of_the_whole_text(model_path):
    model = open(model_path, "rb").read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    parts = ["the ", "of", " ", "   ", "\n", "ing", "é", "日本", "🦜", "<s>", "a" * 9, "Straße ", "0.5", "\t"]
    for chunk, overlap in [(8, 2), (20, 4), (64, 16)]:
        counter = ChunkCounter(model, chunk, overlap)
        for length in (1, 30, 200):
            for _ in range(20):
                text = "".join(rng.choices(parts, k=length))
                assert counter.count([text, ""]) == [len(whole.encode(text)), 0]
        for text in ("x" * 500, " " * 500, "ab" * 300 + " cd" * 40, "🦜" * 90):
            assert counter.count([text]) == [len(whole.encode(text))]


def test_odd_rows(spark, model_path):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "hello world", 9), (3, "hello world", 9), (None, "é", 9)], "doc_id long, text string, n_tokens int")
    rows = sorted(map(tuple, count_tokens(docs, model_path, limit=1).collect()), key=str)
    n = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=model_path).encode(["hello world", "é"])]
    assert rows == [(1, 0, 0, False), (2, 0, 0, False), (3, 11, n[0], True), (3, 11, n[0], True), (None, 2, n[1], n[1] > 1)]
