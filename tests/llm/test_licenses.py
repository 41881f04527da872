"""Licence detections against a plain search with the same rules."""

import random
import re
import time

from airshed.llm import licenses

BITS = [
    "MIT license", "released under the terms of the GNU Lesser General Public License v3", "Apache License, version 2.0", "é x", "license: mit license",
    "under the terms of the gnu general public license as published by the free software foundation", "the BSD-licensed", "in the public domain",
    "SPDX-License-Identifier: MIT", "\n", "licensed under the mit license", "CC BY-NC-SA license",
]


def _detections(text):
    found = [(r["label"], r["priority"], *m.span()) for r in licenses.rules() for m in re.finditer(r["pattern"], text.lower())]
    inside = lambda x, y: y[2] <= x[2] and x[3] <= y[3] and (y[1] > x[1] or (y[1] == x[1] and y[3] - y[2] > x[3] - x[2]))
    return sorted(x for x in found if not any(inside(x, y) for y in found))


def test_detections_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(BITS) for _ in range(rng.choice([0, 1, 3, 10, 60, 300]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: sorted(map(tuple, r.detections)) for r in licenses.scan_licenses(docs).collect()}
    assert found == {i: _detections(text) for i, text in enumerate(texts)}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_many_mentions_in_one_text(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "repeat('the MIT license and ', 50000) AS text")
    begin = time.monotonic()
    row = licenses.scan_licenses(docs).first()
    assert (row.n_base, row.first_word, row.last_word, len(row.detections)) == (50_000, 1, 4 * 49_999 + 1, 50_000)
    assert time.monotonic() - begin < 60
