"""Fingerprints, near duplicates, license notices and secrets."""

import hashlib
import random
import string
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kabusieve.llm import licenses, secrets, simhash, winnowing
from kabusieve.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, words


def plain_simhash(text):
    parts = [w for w in (text or "").encode().lower().split() if w]
    if not parts:
        return 0
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [*ODD_TEXTS, "One two", words(1, 500), words(2, 3)])
def test_simhash_counts_the_bits_of_all_shingles(text):
    assert simhash.simhash(text) == plain_simhash(text)


def test_simhash_of_several_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.simhash(words(3, 100)) == plain_simhash(words(3, 100))


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 40)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False)) for c in centres for n in (0, 1, 2, 3, 4)]
    values = np.array(sorted({*near, 0, -1, -2**63, 7, 8}), np.int64)
    table = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(table).collect()
    close = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3
    at = {int(v): n for n, v in enumerate(values)}
    assert all(close[at[r.a], at[r.b]] for r in links)
    assert groups(len(values), zip(*np.nonzero(close))) == groups(len(values), [(at[r.a], at[r.b]) for r in links])


def groups(size, pairs):
    label = list(range(size))
    for a, b in [(int(a), int(b)) for a, b in pairs]:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_components_of_chains_stars_and_loops(spark):
    edges = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_near_duplicates_keep_one_row_of_each_class(spark):
    base = words(9, 400)
    texts = [base, words(10, 400), base + " more", base, None, "", (None, base), (1, words(10, 400)), "Solo text here"]
    docs = documents(spark, texts, first_id=0)
    classes = simhash.near_duplicate_classes(docs).collect()
    assert sorted((r.id is None, r.id or 0, r.component) for r in classes) == [
        (False, 0, 0), (False, 1, 1), (False, 1, 1), (False, 2, 0), (False, 3, 0), (False, 4, 4), (False, 5, 4),
        (False, 8, 8), (True, 0, 0)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 8]


def test_unlike_texts_stay_where_ids_are_null_or_repeated(spark):
    unlike = [words(n, 300) for n in range(20, 25)]
    docs = documents(spark, [*((None, t) for t in unlike[:3]), (None, unlike[0]), (7, unlike[3]), (7, unlike[4])])
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [*((0, t) for t in unlike[:3]), (7, unlike[3]), (7, unlike[4])])


def test_near_duplicates_of_no_documents(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def plain_winnow(text, gram, window):
    """Places of kept hashes, window by window."""
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    gram = min(gram, len(letters))
    hashes = [int(winnowing.gram_hashes(letters[i:i + gram], gram)[0]) for i in range(len(letters) - gram + 1)]
    kept = []
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start:start + window]
        place = start + max(i for i, h in enumerate(part) if h == min(part))
        kept += [place] if place not in kept else []
    return kept


@pytest.mark.parametrize("block", [50, 1 << 16])
@pytest.mark.parametrize("text", [words(4, 80), "ab" * 100, "a" * 90, "short", "naïve Größe 日本語 🎉" * 5])
def test_winnowing_keeps_the_rightmost_minimum_of_each_window(monkeypatch, text, block):
    monkeypatch.setattr(winnowing, "BLOCK", block)
    for gram, window in ((16, 32), (5, 4), (1, 1)):
        assert winnowing.winnow(text, gram, window)[1].tolist() == plain_winnow(text, gram, window)


def test_shared_passages_leave_a_common_hash(spark):
    passage = words(20, 30)[:47]
    docs = documents(spark, [words(21, 60) + passage + words(22, 60), words(23, 40) + passage])
    a, b = [set(r[0]) for r in docs.select(winnowing.fingerprint(F.col("text"))["hashes"]).collect()]
    assert a & b


def test_likeness_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("own", winnowing.fingerprint(F.col("text")))
    assert [r[0] for r in docs.select(winnowing.likeness(F.col("own"), F.col("own"))).collect()] == [1.0] * len(ODD_TEXTS)
    none = winnowing.fingerprint(F.lit(""))
    assert docs.where("doc_id = 3").select(winnowing.likeness(F.col("own"), none)).first()[0] == 0.0


def test_license_notices_exact_and_misspelt(spark):
    texts = ["Released under the MIT License. Again: under the  MIT\nlicense!", "Released under the MIT Licence.",
             "Apache License, Version 2.0", "Apache License, Version 3.0", "CC BY-NC 4.0", "CC BY-ND", *ODD_TEXTS,
             "ÄÖ Under The Mit License", "thunder the mit license"]
    found = licenses.find_notices(documents(spark, texts)).orderBy("doc_id").collect()
    brief = [[(n.label, n.base, n.first_word) for n in r.notices] for r in found]
    assert brief[:6] == [[("mit", True, 1), ("mit", True, 6)], [("mit", False, 1)], [("apache-2", True, 0)], [],
                         [("cc-by-nc", True, 0)], []]
    assert brief[6:14] == [[]] * 8
    assert brief[14] == [("mit", True, 1)]
    assert not any(base for _, base, _ in brief[15])
    assert [r.n_words for r in found[6:14]] == [len(licenses.WORD.findall(licenses._lower(t or ""))) for t in ODD_TEXTS]
    hit = found[1].notices[0]
    assert texts[1][hit.start:hit.end] == "under the MIT Licence" and hit.edits == 1
    assert found[14].notices[0].start == 3


def test_a_text_of_very_many_notices_takes_linear_time():
    began = time.process_time()
    count, found = licenses.Finder().find("under the mit license, " * 80_000 + "under the mit licence " * 1_000)
    assert count == 324_000 and len(found) == 81_000 and sum(n["base"] for n in found) == 80_000
    assert [n["first_word"] for n in found] == [*range(0, 324_000, 4)] and found[-1]["last_word"] == 323_999
    assert time.process_time() - began < 60


def invented_key(n):
    """A random-looking key that is made up for the test."""
    return hashlib.sha1(str(n).encode()).hexdigest()


def test_secrets_are_told_from_numbers_and_paths(spark):
    # All keys, numbers and addresses are made up for the test.
    texts = [f'{words(n, 5)} token = "{invented_key(n)}" {words(n, 4)}' for n in range(40)]
    texts += [f"{words(n, 5)} {4000000000000000 + n * 7919} {words(n, 4)}" for n in range(40)]
    texts += [f"see https://example.com/files/{invented_key(n)}/x" for n in range(40)] + ODD_TEXTS
    docs = documents(spark, texts)
    found = {r.doc_id: r.probability for r in secrets.find_secrets(docs).collect()}
    assert set(found) == {*range(120)}
    assert all((p >= 0.5) == (n < 40) for n, p in found.items())
    hidden = secrets.redact_secrets(docs)
    assert hidden.columns == docs.columns
    after = dict(hidden.select("doc_id", "text").collect())
    assert all(after[n] == (t.replace(invented_key(n), secrets.REPLACEMENT) if n < 40 else t) for n, t in enumerate(texts))


def test_every_value_of_a_secrets_name_is_judged(spark):
    # All secrets are made up for the test.  A text's secret stands between « and ».
    marked = ['password = "«hunter22»"', 'secret: "«correct-horse-battery»"', "passwd='«Tr0ub4dor&3»'", "API_KEY=«k3yv4lue»",
              "export API_KEY=«a8Kd03mXq91LzP47vT»\n", 'password: str = "«s3same»"', "Password=«w1nter,7»;Database=shop",
              '{"auth_token": "«pale blue fox»", "user": "ann"}', "Authorization: Bearer «ab12.cd34»", "--env=DB_PASSWORD=«x9!k»",
              "password = None", "token = get_token()", "author: Smith", "the secret: practice every day", 'password = ""',
              "max_tokens = 512"]
    texts = [t.replace("«", "").replace("»", "") for t in marked]
    keys = [f'{words(n, 5)} token = "{invented_key(n)}" {words(n, 4)}' for n in range(300)]
    docs = documents(spark, texts + keys)
    expected = {n: t[t.index("«") + 1:t.index("»")] for n, t in enumerate(marked) if "«" in t}
    found = secrets.find_secrets(docs).where(f"doc_id < {len(texts)} and probability >= 0.5").collect()
    assert {r.doc_id: r.candidate for r in found} == expected and len(found) == len(expected)
    after = dict(secrets.redact_secrets(docs).select("doc_id", "text").collect())
    assert all(after[n] == t.replace(expected.get(n, "\0"), secrets.REPLACEMENT) for n, t in enumerate(texts))


def test_nameless_secrets_are_told_from_digests_and_names(spark):
    # All secrets, digests and addresses are made up for the test.
    rng = random.Random(77)
    letters = string.ascii_letters + string.digits
    drawn = lambda size, of=letters: "".join(rng.choices(of, k=size))
    secret = {
        "plain password": lambda: ("password: ", f"{drawn(6, string.ascii_lowercase)}{rng.randrange(1000, 9999)}", "\n"),
        "password in an address": lambda: ("postgres://app:", drawn(10), "@db.internal:5432/shop"),
        "key block": lambda: ("see\n", f"-----BEGIN RSA PRIVATE KEY-----\n{drawn(64)}\n{drawn(30)}==\n-----END RSA PRIVATE KEY-----", "\n"),
        "web token": lambda: ("sent ", f"eyJ{drawn(33)}.eyJ{drawn(60)}.{drawn(43)}", " today"),
        "prefixed token": lambda: ("run it with ", f"{rng.choice(['ghx', 'sk_live', 'glpt'])}_{drawn(32)}", " now"),
        "bare key": lambda: ("it was ", drawn(36), " before"),
        "bare hex key": lambda: ("then ", drawn(32, "0123456789abcdef"), " works")}
    clean = {
        "commit": lambda: ("fixed in commit ", drawn(40, "0123456789abcdef"), " on Monday"),
        "checksum": lambda: ("checksum: ", drawn(64, "0123456789abcdef"), "\n"),
        "identifier": lambda: ("call ", f"updateUserNameById{rng.randrange(10)}", " first"),
        "file": lambda: ("open ", f"report-of-sales-{rng.randrange(2000, 2030)}-final", " now"),
        "number": lambda: ("order ", str(rng.randrange(10 ** 17, 10 ** 18)), " came")}
    rows = [(kind, *make()) for kind, make in (secret | clean).items() for _ in range(20)]
    texts = [f"{words(n, 6)} {before}{text}{after} {words(n + 1, 6)}" for n, (_, before, text, after) in enumerate(rows)]
    hidden = dict(secrets.redact_secrets(documents(spark, texts)).select("doc_id", "text").collect())
    gone = {kind: 0 for kind in secret | clean}
    for n, (kind, _, text, _) in enumerate(rows):
        gone[kind] += text not in hidden[n]
        assert hidden[n] in (texts[n], texts[n].replace(text, secrets.REPLACEMENT))
    assert all(gone[kind] >= 18 for kind in secret) and all(gone[kind] <= 1 for kind in clean), gone


@pytest.mark.parametrize("value", ["a.b," * 100_000, "token" * 20_000, "\\n" * 100_000])
def test_very_long_values_are_found_whole(spark, value):
    docs = documents(spark, [f'secret = "{value}"', f"{value} secret={value}x"])
    found = secrets.find_candidates(docs).groupBy("doc_id").agg(F.max(F.length("candidate"))).collect()
    assert dict(found) == {0: len(value), 1: len(value) + 1}


def test_secrets_without_findings(spark):
    assert secrets.find_secrets(documents(spark, [])).collect() == []
    assert [r.text for r in secrets.redact_secrets(documents(spark, ["plain", None])).orderBy("doc_id").collect()] == ["plain", None]


def test_every_finding_shapes_the_forest(spark):
    """A forest that draws some of the findings depends on where they lie."""
    # Candidates and labels are made up for the test.
    found = spark.range(12000).selectExpr(
        "id", "substr(sha2(string(id), 256), 1, 16 + id % 40) as candidate", "if(id % 3 = 0, 'key = ', 'see ') as before", "'' as after",
        "int(crc32(string(id)) % 4 = 0 or id % 7 = 0) as is_secret")
    votes = []
    for spread in (found.repartition(3, "candidate"), found.orderBy(F.desc("id")).coalesce(1)):
        probability = secrets.fit_forest(spread, "(?i)word")
        votes.append(dict(found.select("id", probability(F.struct("candidate", "before", "after"))).collect()))
    assert votes[0] == pytest.approx(votes[1])


def test_dealing_with_secrets_runs_no_python(spark):
    docs = documents(spark, [f'password: "{invented_key(1)}"', "1234567890123456"])
    plan = secrets.redact_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("use", [secrets.find_secrets, secrets.redact_secrets])
def test_secrets_are_learned_from_every_text(spark, monkeypatch, use):
    # The passwords are made up for the test.
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(F.lit('password = "x7'), "id", F.lit('"')).alias("text"))
    learned = []
    monkeypatch.setattr(secrets, "fit_forest", lambda found, words: learned.append(found.where("is_secret = 1").count()) or (
        lambda candidate: F.lit(1.0)))
    assert use(docs).count() == 21_000 and learned == [21_000]
