"""Small tables with odd rows for the corpus operators. All texts are made up for the tests."""

import hashlib
import os
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm import bpe, jaccard, languages, licenses, mixing, quality, topk, toxicity, vectors

SCHEMA = "doc_id long, text string, lang string, source string, copies int"
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, BASE, "en", "a", 0),
    (2, BASE.replace("word30", "other"), "en", "a", 0),
    (3, BASE, "en", None, 0),
    (3, BASE, "en", None, 0),
    (4, None, None, "b", 0),
    (5, "", "en", "b", 0),
    (6, "one", "de", "b", 0),
    (None, "two words", "de", "b", 0),
    (7, "Released under the MIT\n License. Apache license", "en", "b", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_jaccard_classes(docs):
    rows = Counter(map(tuple, jaccard.jaccard_join(docs).collect()))
    expected = [(1, 3, 1), (2, 3, 1), (3, 3, 1), (3, 3, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (None, 0, None), (7, 0, 7)]
    assert rows == Counter(expected)
    assert jaccard.jaccard_join(docs.limit(0)).count() == 0
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 5, 6, 7, None]


def test_jaccard_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(60):  # families of edited copies, from nearly equal to unlike
        words = [f"w{i}" for i in rng.integers(0, 400, rng.integers(3, 90))]
        for _ in range(rng.integers(1, 9)):
            copy = list(words)
            for place in rng.integers(0, len(words), rng.integers(0, 3)):
                copy[place] = f"e{rng.integers(0, 9)}"
            texts.append(" ".join(copy))
    rows = [(i // 2, text) for i, text in enumerate(texts)]  # two texts under each doc_id
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    sets = [shingles(text) for text in texts]
    near = np.array([[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    root = np.arange(len(sets))
    while (new := np.where(near, root, len(sets)).min(axis=1)).tolist() != root.tolist():
        root = new
    found = jaccard.jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter((i // 2, int(near[i].sum()) - 1, int(root[i]) // 2) for i in range(len(sets)))
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == len(set(root)) and {r.doc_id for r in kept} == {int(r) // 2 for r in root}


def test_prefixes_are_shortened_until_the_target_recall():
    assert jaccard.forest(0.8, 0.999) == (16, [6, 5, 4]) and jaccard.forest(0.95, 0.9) == (16, [6])
    trees, depths = jaccard.forest(0.2, 0.999)
    assert depths[-1] == 1 and 1 - 0.8**trees >= 0.999


def test_many_close_copies_do_not_hide_links_near_the_threshold(spark):
    close = [(i, " ".join("other" if k == i else f"close{k}" for k in range(400))) for i in range(400)]
    # Both texts of a pair share 89 of 111 shingles, a similarity of 0.802.
    pairs = [(1000 + 2 * i + j, " ".join(f"pair{i}x{k}y{j * (k >= 93)}" for k in range(104))) for i in range(400) for j in range(2)]
    found = jaccard.jaccard_join(spark.createDataFrame(close + pairs, "doc_id long, text string")).collect()
    assert Counter((r.doc_id >= 1000, r.n_links) for r in found) == {(False, 399): 400, (True, 1): 800}


def test_shared_shingles_are_counted():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, 200).astype(np.uint64)) for _ in range(9)]
    left, right = np.arange(4), np.arange(4, 9)
    assert (jaccard.overlaps(sets, left, right) == [[len(np.intersect1d(sets[a], sets[b])) for b in right] for a in left]).all()


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, f"s{i % 3}", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    quality_weights = mixing.quality_weights(spark.createDataFrame([(1, 1), (1, None)], "doc_id long, quality int"))
    mix = mixing.mix_sources(docs, quality_weights).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all()
    for _, source in mix.groupby("source"):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 7
    again = mixing.mix_sources(docs, quality_weights).toPandas()
    assert dict(zip(mix.doc_id, mix.taken)) == dict(zip(again.doc_id, again.taken)) and len(mix) == 600
    assert mixing.mix_sources(docs.limit(0), quality_weights).count() == 0


def test_mixed_rows_keep_all_columns(spark):
    rows = [(i, None if i == 3 else "w " * (1 + i % 5), None if i < 9 else "s", -i, f"t{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int, times string")
    weights = mixing.quality_weights(spark.createDataFrame([], "doc_id long, quality int"))
    mix = {r.doc_id: r.times for r in mixing.mix_sources(docs, weights).collect()}
    taken = mixing.take_mix(docs, weights)
    assert taken.columns == docs.columns
    assert Counter(map(tuple, taken.collect())) == Counter({row: mix[row[0]] for row in rows if mix[row[0]]})
    assert mixing.take_mix(docs.limit(0), weights).count() == 0


def test_license_places(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[7].n_words, found[7].n_base, found[7].first_word, found[7].last_word) == (7, 2, 3, 5)
    assert (found[7].base_labels, found[7].labels) == ("apache,mit", "apache,mit")
    assert (found[4].n_words, found[4].n_base, found[4].first_word, found[4].labels) == (0, 0, None, "")


def test_identifiers_need_no_other_mention(spark):
    identifiers = {
        "mit": "MIT MIT-0 Expat", "apache": "Apache-2.0", "gpl": "GPL-3.0-only GNU-GPL", "lgpl": "LGPL-2.1 GNU-LGPL", "agpl": "AGPL-3.0 GNU-AGPL",
        "gfdl": "GFDL-1.3", "bsd": "BSD-3-Clause", "isc": "ISC", "mpl": "MPL-2.0 Mozilla-Public", "epl": "EPL-2.0", "eupl": "EUPL-1.2", "cddl": "CDDL-1.0",
        "cc0": "CC0-1.0", "cc-by-nc": "CC-BY-NC-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nd": "CC-BY-ND-4.0", "cc-by": "CC-BY-4.0", "cc": "Creative-Commons",
        "unlicense": "Unlicense", "wtfpl": "WTFPL", "zlib": "Zlib", "boost": "BSL-1.0 Boost-Software", "artistic": "Artistic-2.0", "python": "Python-2.0 PSF-2.0 Python-Software",
        "ofl": "OFL-1.1 Open-Font", "odbl": "ODbL-1.0 Open-Database", "postgresql": "PostgreSQL", "openssl": "OpenSSL", "php": "PHP-3.01", "ruby": "Ruby", "vim": "Vim", "ms-pl": "MS-PL MS-RL",
    }
    assert set(identifiers) == {label for label, *_ in licenses.FAMILIES}
    samples = [(label, f"SPDX-License-Identifier: {i}") for label, names in identifiers.items() for i in names.split()]
    samples.append(("mit", "Released under the Expat license"))
    rows = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(samples)], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score >= 0.8) for r in licenses.scan_licenses(rows).collect()}
    assert found == {n: (label, True) for n, (label, _) in enumerate(samples)}


def test_bpe_is_the_tokenizers(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = own.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert Counter(map(tuple, bpe.round_trip(docs, path).collect())) == Counter(expected)


def test_long_words_are_folded_like_short_ones(monkeypatch):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list(letters), n)) for letters in ("ab", "the rain", "éüß中文", "a") for n in (2, 9, 60, 300, 3000)]
    for word in words:
        if word.encode() not in ranks:
            assert bpe.fold_word(word.encode(), ranks) == bpe._fold_long(word.encode(), ranks) == own.encode_ordinary(word)
    begin = time.monotonic()
    bpe.fold_word(b"gratis" * 100_000, ranks)
    assert time.monotonic() - begin < 60


def test_bpe_of_an_empty_table_and_a_column_named_ids(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(7, "b b a", "old"), (8, None, "old")], "n long, text string, ids string")
    ids = ",".join(str(ranks[piece]) for piece in (b"b", b" b", b" a"))
    assert {tuple(r) for most in (1, 9) for r in bpe.encode_texts(docs, ranks, most).collect()} == {(7, "b b a", ids), (8, None, "")}
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_languages_of_odd_texts(docs):
    model = languages.train_languages(docs)
    found = languages.identify_languages(docs, model).select("doc_id", "lang_pred").collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (4, 5)} == {4: "und", 5: "und"}
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.train_languages(docs.limit(0))).collect()} == {"und"}


def test_languages_do_not_depend_on_the_texts_beside(spark):
    rng = np.random.default_rng(6)
    letters = {"xx": "abcdefgh", "yy": "ghijklmn"}
    text = lambda lang, most: " ".join("".join(rng.choice(list(letters[lang]), rng.integers(1, 9))) for _ in range(rng.integers(1, most)))
    rows = [(i, text(lang, most), lang) for i, (lang, most) in enumerate([("xx", 40), ("yy", 40), ("xx", 3), ("yy", 3)] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    langs, table = languages.train_languages(docs.where("doc_id < 200").withColumnRenamed("lang_pred", "lang"))
    texts = pa.array([t for _, t, _ in rows], pa.string())
    together = languages.detect(texts, table)
    assert (together == np.concatenate([languages.detect(texts[i : i + 1], table) for i in range(len(texts))])).all()
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, (langs, table)).collect()}
    unseen = [found[i] == lang for i, _, lang in rows if i >= 200]
    assert np.mean(unseen) > 0.95


def test_texts_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.drop_unknown_languages(spark, docs, "").collect()] == [1]


def test_toxicity_is_learned_from_tables(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 500, 40)) for _ in range(1200)]
    rows = [(i, f"{t} nastyword" if i % 15 == 0 else t, -1.0) for i, t in enumerate(texts)] + [(2000, None, 0.0), (2001, "", 0.0), (None, "w1 nastyword", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    marks = [(i, int(i % 15 == 0)) for i in range(1200)] + [(0, None), (None, 1), (5000, 1), (2000, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    known = F.coalesce(F.col("doc_id") % 4 != 2, F.lit(True))
    model = toxicity.train_toxicity(docs, labels, known)
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    assert len(found) == 1203 and all(0 <= score <= 1 for score in found.values())
    assert [i for i, score in found.items() if score >= 0.7] == [*range(0, 1200, 15), None]
    assert found[2000] == found[2001] < 0.5 and all(score < 0.5 for i, score in found.items() if i and i % 15)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    for nothing in (labels.where("toxic = 0"), labels.limit(0)):
        assert toxicity.train_toxicity(docs, nothing, known) is None
    assert toxicity.train_toxicity(docs.limit(0), labels, known) is None
    assert {r.toxicity for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_quality_of_odd_texts(spark, docs):
    found = {r.doc_id: r for r in quality.judge_quality(docs, spark.createDataFrame([(i,) for i in range(1, 8)], "doc_id long")).collect()}
    assert len(found) == 8 and found[4].perplexity is None and not found[5].kept
    assert not any(r.kept for r in quality.judge_quality(docs, spark.createDataFrame([], "doc_id long")).collect())


def test_short_trusted_texts_do_not_set_the_limit_for_long_ones(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(50)]
    good = [" ".join(rng.choice(words, 80)) for _ in range(300)]
    short = [chr(0x4E00 + i) for i in range(30)]
    # Every fourth word of the poor texts is made of random letters.
    poor = [" ".join("".join(rng.choice(list("qrstuvwxyz"), 6)) if k % 4 == 0 else w for k, w in enumerate(rng.choice(words, 80))) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + short + poor)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge_quality(docs, docs.where("doc_id < 330")).where("kept").collect()}
    assert len(kept & set(range(300))) >= 290 and not kept & set(range(330, 380))


def test_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 6, 0), (203, [float("nan")] * 6, 0), (204, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i <= 200}
    links = {i: sum(j != i and b == y and a @ x >= 0.93 for j, (x, y) in unit.items()) for i, (a, b) in unit.items()}
    assert {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()} == links | {201: 0, 202: 0, 203: 0, 204: 0}
    scaled = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in rows if i not in (201, 203)}
    best = sorted((-int(x @ scaled[5]), i) for i, x in scaled.items() if i != 5)[:4]
    found = topk.top_k(table, table.where("vec_id = 5"), 4).orderBy("rank").collect()
    assert [(-r.score, r.vec_id) for r in found] == best
