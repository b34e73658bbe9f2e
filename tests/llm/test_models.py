"""Language, quality, tokens, packing, shards and vectors."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kabusieve.llm import bpe, language, packing, quality, sharding, vectors
from kabusieve.llm.tokens import default_tokenizer, encoder
from tests.llm.rows import ODD_TEXTS, documents, words

SPECIAL = "one<|endoftext|>two <|endoftext|>"
TEXTS = [*ODD_TEXTS, SPECIAL, words(1, 300), "I'll  go\n\n there's 100%", "a" * 999, " " * 300 + "x", "--==" * 99]


@pytest.fixture(scope="module")
def reference():
    """Ids by the tokenizer's own library."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_bpe_gives_the_tokenizers_ids_and_text(spark, reference):
    tokenizer, ids = reference
    rows = bpe.encode_documents(documents(spark, TEXTS), default_tokenizer()).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == ids
    assert [r.decoded for r in rows] == [tokenizer.decode(x, skip_special_tokens=False) for x in ids]
    assert [encoder(default_tokenizer()).encode(t or "", allowed_special="all") for t in TEXTS] == ids


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "1234567890" * 50_000, "x-=_" * 5_000])
def test_very_long_words_and_blanks_give_the_tokenizers_ids(reference, text):
    ids = reference[0].encode(text, add_special_tokens=False).ids
    assert bpe.codec(default_tokenizer()).encode(text) == ids
    assert packing.token_ids(text, default_tokenizer()) == ids


def test_bpe_decodes_broken_characters_like_the_tokenizer(reference):
    tokenizer, ids = reference
    broken = ids[4][:-1]
    assert bpe.codec(default_tokenizer()).decode(broken) == tokenizer.decode(broken, skip_special_tokens=False)


def test_packing_holds_every_token_once_without_gaps(spark, reference):
    pieces = packing.token_pieces(documents(spark, TEXTS), default_tokenizer(), capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.length == 64 or r.piece == 0
        assert r.crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [whole[n] for n in range(len(TEXTS))] == [ids + [2] for ids in reference[1]]
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= -(-sum(map(len, whole.values())) // 64) + 1


def test_best_fit_takes_the_tightest_sequence_and_closes_the_fullest():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [fit.place(n) for n in (5, 8, 9, 1, 2)] == [(2, 0), (3, 0), (4, 0), (3, 8), (2, 5)]
    for length in (0, 11):
        with pytest.raises(ValueError):
            fit.place(length)


def test_packing_nothing(spark):
    assert packing.pack_pieces(packing.token_pieces(documents(spark, []), default_tokenizer())).collect() == []


def test_languages_by_their_letters(spark):
    german = ["der Garten und die schöne Straße " * n for n in range(1, 9)]
    english = ["the garden and that lovely street " * n for n in range(1, 9)]
    rows = [(t, "de") for t in german] + [(t, "en") for t in english] + [(None, "en"), ("12", "fr"), ("mixed", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    docs = documents(spark, ["UND DIE STRASSE", "And That Street!", *ODD_TEXTS])
    found = docs.select("doc_id", model.predict(F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.language for r in found][:5] == ["de", "en", "und", "und", "und"] and found[-1].p.language == "und"
    assert all(0 <= r.p.score <= 1 for r in found)
    untaught = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert docs.select(untaught.predict(F.col("text"))["language"]).distinct().collect() == [("und",)]


def test_a_rare_language_is_learned_beside_a_frequent_one(spark):
    rows = [(f"the garden {words(n, 5)}", "en") for n in range(3000)] + [("der schöne Garten", "de")]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_rows=10)
    assert model.languages == ["de", "en"]


def test_text_vectors_are_the_same_in_blocks(monkeypatch):
    texts = [*ODD_TEXTS, "".join(map(chr, range(0x4E00, 0x4F00))), words(5, 200)]
    whole = language.text_vectors(texts, 64)
    monkeypatch.setattr(language, "TRIPLES_AT_ONCE", 7)
    assert np.allclose(language.text_vectors(texts, 64), whole, atol=1e-6)
    assert language.text_vectors([], 64).shape == (0, 64)


def test_line_features_count_the_characters_of_each_line():
    features, sizes, counts = quality.line_features(["ab C1\n\n.#é", None, "\n"])
    assert counts.tolist() == [3, 1, 2] and sizes.tolist() == [5, 0, 4, 0, 0, 0]
    assert np.allclose(features[:3, :6], [[0, 0.4, 0.2, 0.2, 0.2, 0], [0] * 6, [0.25, 0.5, 0, 0, 0, 0.25]])
    assert not features[3:, :6].any()


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    counts = np.array([3, 1, 4])
    scores, moves = rng.normal(size=8), rng.normal(size=(2, 2))
    good, pairs = quality.marginals(scores, moves, counts)
    expected, expected_pairs, start = [], np.zeros((2, 2)), 0
    for n in counts:
        ways = np.array(np.meshgrid(*[[0, 1]] * n, indexing="ij")).reshape(n, -1).T
        weight = np.exp(ways @ scores[start:start + n] + moves[ways[:, :-1], ways[:, 1:]].sum(1))
        weight /= weight.sum()
        expected += (weight @ ways).tolist()
        np.add.at(expected_pairs, (ways[:, :-1], ways[:, 1:]), weight[:, None])
        start += n
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_quality_on_texts_that_were_not_learned(spark):
    # Shouted lines and lines of symbols are made up as bad texts.
    good = lambda n: "\n".join(words(n * 10 + k, 12) + "." for k in range(n % 4 + 1))
    bad = lambda n: good(n).upper().replace(" ", "!! ") if n % 2 else good(n).replace(" ", "### ")
    rows = [(good(n), 1) for n in range(60)] + [(bad(n), 0) for n in range(60)] + [(None, 1), ("x", None)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    docs = documents(spark, [good(n) for n in range(60, 90)] + [bad(n) for n in range(60, 90)] + ODD_TEXTS)
    scores = [r[0] for r in docs.orderBy("doc_id").select(model.predict(F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert np.mean([s >= 0.5 for s in scores[:30]] + [s < 0.5 for s in scores[30:60]]) >= 0.95
    one_label = quality.fit_quality(spark.createDataFrame(rows[:5], "text string, quality int"))
    assert one_label.qualities(["a", None]).tolist() == [0.5, 0.5]


def test_every_line_of_a_long_text_is_learned(spark):
    # Lines of symbols are made up as the bad part, which lies in a small part of each bad text only.
    good = lambda n: [words(n * 1000 + k, 8) + "." for k in range(200)]
    bad = lambda n: [*good(n)[:150 - n], *["#### $$ " * 30] * 12, *good(n)[150 - n:]]
    rows = [("\n".join(make(n)), label) for n in range(24) for make, label in ((good, 1), (bad, 0))]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, quality int"))
    scores = model.qualities(["\n".join(make(n)) for n in range(30, 50) for make in (good, bad)])
    assert (scores[::2] >= 0.5).all() and (scores[1::2] < 0.5).all()


def test_shards_are_even_and_stable():
    names = [f"s{n}" for n in range(7)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if b is not None and a != 6)
    assert moved < 1009 * 0.15
    for shards, slots in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c", "d"], 3)):
        with pytest.raises(ValueError):
            sharding.lookup_table(shards, slots)


def test_rows_get_the_shard_of_their_slot(spark):
    docs = documents(spark, ["x"] * 50 + [(None, "y"), (None, "z"), (3, "w")])
    placed = sharding.assign_shards(docs, F.col("doc_id"), ["a", "b", "c"], 101)
    table = sharding.lookup_table(["a", "b", "c"], 101)
    rows = placed.collect()
    assert len(rows) == 53 and all(r.shard == "abc"[table[r.slot]] for r in rows)
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def close_vectors():
    """Groups of near and equal vectors, single ones, and ones that can't be compared."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    found = [c + rng.normal(size=16) * spread for c in centres for spread in (0, 0.02, 0.05, 0.1, 0.2)]
    found += [centres[0]] * 30 + [centres[1] * 1e-200, centres[1] * 1e200, rng.normal(size=5)]
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(found)]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + [(1000 + n, v, 0) for n, v in enumerate(bad)] + [(2000, centres[0].tolist(), None)]


@pytest.mark.parametrize("block", [4096, 8])
def test_vector_links_against_all_pairs(spark, block):
    rows = close_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: (r.n_links, r.component) for r in vectors.link_near_vectors(table, block=block).collect()}
    usable = [r for r in rows if r[0] < 1000]
    unit = [vectors.unit_rows(np.array([v]))[0] for _, v, _ in usable]
    links = [[j for j in range(len(usable)) if i != j and usable[i][2] == usable[j][2] and len(unit[i]) == len(unit[j])
              and unit[i] @ unit[j] >= 0.98] for i in range(len(usable))]
    assert all(got[r[0]] == (0, r[0]) for r in rows if r[0] >= 1000)
    counts = [got[r[0]][0] for r in usable]
    assert all(c <= len(x) for c, x in zip(counts, links))
    assert sum(counts) >= 0.98 * sum(map(len, links))


@pytest.mark.parametrize("common", [0.0, 0.9])
def test_vectors_with_a_common_direction_are_found(spark, common):
    """Pairs at cosine 0.982 among vectors whose mean cosine is ``common``."""
    rng = np.random.default_rng(3)
    shared = np.sqrt(common) * np.eye(64)[0]
    one = vectors.unit_rows(shared + np.sqrt(1 - common) * vectors.unit_rows(rng.normal(size=(3000, 64))))
    aside = rng.normal(size=one.shape)
    aside = vectors.unit_rows(aside - (aside * one).sum(1, keepdims=True) * one)
    rows = [(n, v.tolist(), 1) for n, v in enumerate(np.concatenate([one, 0.982 * one + np.sqrt(1 - 0.982 ** 2) * aside]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.id: r.component for r in vectors.link_near_vectors(table).collect()}
    assert np.mean([found[n] == found[n + 3000] for n in range(3000)]) >= 0.95


def test_tables_get_more_bits_with_more_vectors():
    """Twice the vectors are about twice the compared pairs."""
    rng = np.random.default_rng(4)
    pairs = []
    for size, bits in ((8_000, 9), (16_000, 10)):
        units = vectors.unit_rows(rng.normal(size=(size, 32)))
        keys = vectors.Quantiser(units[:4000], bits, 0.98).keys(units)
        pairs.append(sum((np.unique(column, return_counts=True)[1] ** 2).sum() for column in keys.T))
    assert pairs[1] < 2.8 * pairs[0]


def test_vectors_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.link_near_vectors(table).collect() == []
