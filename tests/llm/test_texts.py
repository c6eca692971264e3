"""Operators that judge each text: compared with plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from entitylog.llm import bpe, personal, quality, rules, secrets, tagger
from entitylog.llm.frames import drawn, hash_bound
from entitylog.llm.frames import documents
from entitylog.llm.words import repeated_words
from entitylog.sources.tables import read_table

ODD = [None, "", " ", "\n\n", "a", "é" * 3000, "word " * 5000, "x" * 50_000, "a\x00b"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd texts with repeated rows and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", None, 1.0, 7) for i, t in enumerate(ODD * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, row int")


def test_repeated_words_match_a_plain_count():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert repeated_words(words) == len(covered)


def test_encoding_equals_the_public_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Codec(path)
    rng = random.Random(2)
    letters = "aeioutnshr  '\n\t\r.,!<|>0123½²٣日本語éñ  🙂ſK_-=+İ"
    texts = [t or "" for t in ODD] + ["<|endoftext|>", "a<|endoftext|>b <|endoftext|> ", "it's 'LL antidisestablishmentarianism"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    want = library.encode_batch(texts, add_special_tokens=False)
    for text, mine, theirs in zip(texts, own.encode_batch(texts), want, strict=True):
        assert mine.tolist() == theirs.ids, text
        assert own.decode(mine) == library.decode(theirs.ids, skip_special_tokens=False)


def test_long_unbroken_words_are_encoded_as_by_the_public_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Codec(path)
    rng = random.Random(8)
    for letters, size in [("ab", bpe.LONG_WORD), ("a", 5000), ("the", 4001), ("abcdefghijklmnopqrstuvwxyzéñ", 200_000)]:
        word = "".join(rng.choices(letters, k=size))
        assert next(own.encode_batch([word])).tolist() == library.encode(word, add_special_tokens=False).ids


def test_encoding_columns_round_trip(odd_rows):
    rows = odd_rows.select("text", bpe.encode(odd_rows["text"]).alias("ids")).select("text", "ids", bpe.decode("ids").alias("back")).collect()
    assert [r.back for r in rows] == [r.text or "" for r in rows]


def test_personal_patterns_match_plain_expressions():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind: int, text: str) -> bool:
        digits = re.sub("[^0-9]", "", text)
        if kind == 1:
            return max(map(int, text.split("."))) <= 255
        if kind == 2:
            doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
        return kind == 0 or 8 <= len(digits) <= 15

    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("ab@@..0123499 -+()_", k=rng.randrange(60)))
        want = [(k, m.start(), m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if passes(k, m[0])]
        assert personal.base_spans(text) == want


def test_tagger_learns_and_adds_other_notations(spark):
    # Made-up personal data in made-up sentences.
    rng = random.Random(4)
    texts = [f"please call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} about item {i}" if i % 2 else
             f"you may write to user{i}@mail{i % 9}.example.com any time" for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = personal.train(docs)
    found = personal.find_personal(["you may call (456) 555-2186 or write to us about item 12", "version 2.0 of item 7", ""], model)
    assert [len(more) for _, more in found] == [1, 0, 0]
    assert personal.train(docs.where("false")) is None


def test_tagger_reads_long_spaced_addresses(spark):
    # Made-up addresses.
    rng = random.Random(7)
    texts = [f"you may write to {''.join(rng.choices('aeinrst.', k=rng.randrange(3, 30)))}a{i}@mail{i % 9}.example.com any time" for i in range(900)]
    model = personal.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    address = "annastasia.terresina.instertation @ mail3.interesantissertains.example.com"
    [(base, more)] = personal.find_personal([f"you may write to {address} any time"], model)
    assert (base, more) == ([], [(0, 17, 17 + len(address))])


def test_regions_hold_whole_words():
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices("ab @5\n", [30, 30, rng.choice([1, 5, 20]), 1, 1, 1], k=rng.randrange(200)))
        near = {i for m in re.finditer("[5@]", text) for i in range(max(0, m.start() - personal.MARGIN), min(len(text), m.start() + personal.MARGIN))}
        whole = near | {i for m in re.finditer(r"\S+", text) if near & set(range(*m.span())) for i in range(*m.span())}
        regions = personal._regions(text)
        assert {i for a, b in regions for i in range(a, b)} == whole
        assert all(b <= c for (_, b), (c, _) in zip(regions, regions[1:], strict=False))


def test_tagger_gradient():
    rng = np.random.default_rng(5)
    model, chars, tags = tagger.Tagger(6, 3), rng.integers(0, 6, (4, 9)), rng.integers(0, 3, (4, 9))
    model.w = {k: v.astype(float) for k, v in model.w.items()}

    def loss() -> float:
        scores, step, rows = model.emissions(chars), model.w["step"], np.arange(4)
        total = scores[0]
        for s in scores[1:]:
            total = s + np.log(np.exp(total[:, :, None] + step).sum(1))
        gold = sum(s[rows, tags[:, t]] for t, s in enumerate(scores)) + sum(step[tags[:, t], tags[:, t + 1]] for t in range(8))
        return float((np.log(np.exp(total).sum(1)) - gold).sum() / chars.size)

    slopes = model._slopes(chars, tags)
    for name in model.w:
        at = (1,) * model.w[name].ndim
        model.w[name][at] += 1e-4
        high = loss()
        model.w[name][at] -= 2e-4
        low = loss()
        model.w[name][at] += 1e-4
        assert (high - low) / 2e-4 == pytest.approx(slopes[name][at], abs=2e-5)


def test_quality_on_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in read_table(spark, data, "labels").collect()}
    rows = [r for r in quality.quality_scores(spark, data).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_rows(spark, odd_rows):
    labels = spark.createDataFrame([(1, None), (None, 1), (99, 0)], "doc_id long, quality int")
    model = quality.train(odd_rows, labels)
    assert {round(r[0], 6) for r in odd_rows.select(quality.score(odd_rows["text"], model)).collect()} == {0.5}
    assert quality.drop_poor(odd_rows, labels).columns == odd_rows.columns
    assert quality.drop_poor(odd_rows, labels).count() == odd_rows.count()  # nothing was learned


def test_samples_keep_their_share_at_any_size(spark):
    for rows in (10**5, 10**11, 10**14):  # 20,000 of so many hashes, spread evenly over all values
        assert abs((hash_bound(20_000 / rows) + 2**63) / 2**64 * rows - 20_000) < 1
    assert spark.range(1000).where(drawn(F.col("id"), 1.5)).count() == 1000
    assert abs(spark.range(100_000).where(drawn(F.col("id"), 0.1)).count() - 10_000) < 500


def test_rules_keep_their_promise(spark):
    assert rules.is_safe(0, 300, 0.02, 0.05) and not rules.is_safe(0, 100, 0.02, 0.05) and not rules.is_safe(9, 300, 0.02, 0.05)
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    good = {r.doc_id for r in read_table(spark, data, "labels").where("quality = 1").collect()}
    rows = [r for r in rules.rule_verdicts(spark, data).collect() if r.doc_id in good and not r.base_failed]
    assert sum(not r.kept for r in rows) <= 0.02 * len(rows)


def test_copies_count_as_one_trial(spark):
    # 400 copies of one good text promise nothing about others, 400 different texts do.
    labels = spark.range(900).selectExpr("id AS doc_id", "IF(id < 800, 1, 0) AS quality")
    text = "array_join(transform(sequence(1, 30), i -> concat('w', i, '{}')), ' ')"
    bad = text.format("!").replace("' ')", "' # ')")
    same = spark.range(900).selectExpr("id AS doc_id", "'en' AS lang", f"IF(id < 800, {text.format('')}, concat({bad}, id)) AS text")
    other = spark.range(900).selectExpr("id AS doc_id", "'en' AS lang", f"concat(IF(id < 800, {text.format('')}, {bad}), id) AS text")
    assert rules.judge(same, labels).where("NOT kept").count() == 0
    assert rules.judge(other, labels).where("NOT kept AND doc_id >= 800").count() == 100


def test_rule_counts_of_odd_rows(spark, odd_rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in rules.judge(odd_rows, labels).collect()}
    for i, text in enumerate(ODD * 2):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert rows[i].kept == (not rows[i].base_failed)


def test_secrets_follow_ownership(spark, odd_rows):
    # Made-up credentials: one copied by every owner, one that a single owner has.
    copied, own = "zX81kQ0pLm27VbN4tRs9", "Qp7Lk3Zx9Vb5Nm1Rt8Ws"
    rows = [(i, f"use {copied} here", f"owner{i}") for i in range(5)] + [(9, f"key {own} and password = 'hunter2hunter2'", "owner1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [secrets.KINDS[s.kind] for s in r.found] for r in secrets.scan(docs).collect()}
    assert found == {**{i: [] for i in range(5)}, 9: ["token", "assign"]}
    masked = {r.doc_id: r.text for r in secrets.mask(docs).collect()}
    assert masked[0] == rows[0][1] and own not in masked[9] and "hunter2" not in masked[9]
    assert secrets.mask(odd_rows).columns == odd_rows.columns
    assert sorted(map(str, (r.text for r in secrets.mask(odd_rows).collect()))) == sorted(map(str, ODD * 2))


def test_secrets_in_many_repositories_are_examples(spark):
    # A made-up credential that one owner's documents repeat.
    copied = "zX81kQ0pLm27VbN4tRs9"
    docs = spark.range(300).selectExpr("id AS doc_id", f"'use {copied} here' AS text", "'one' AS source")
    assert {len(r.found) for r in secrets.scan(docs).collect()} == {0}
    assert {r.found[0].live for r in secrets.scan(docs.limit(5)).collect()} == {True}


def test_secret_patterns_match_plain_expressions():
    # Made-up text full of near credentials.
    rng = random.Random(9)
    pieces = ["password", "TOKEN", "api_key", "apikey", "secret", "=", ": ", '"', "'", " ", "\n", "AKIA", "ABCDEFGH1234", "deadbeef01", "0a1b2c3d4e5f6071", "x/y+z==", "é", "ſ"]
    kinds = [r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"(AKIA[A-Z0-9]+)", r"([0-9a-f]+)"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(30)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if len(m[1]) >= [8, 16, 32][k])
        found = secrets.find_secrets(text)
        assert [(a, k, b) for k, a, b, _ in found if k < 3] == want
        assert not any(k == 3 and a < y and x < b for k, a, b, _ in found for j, x, y, _ in found if j < 3)


def test_findings_have_stable_digests(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = documents(spark, data).count()
    rows = secrets.secret_findings(spark, data).collect()
    assert len(rows) == texts
    empty = hashlib.sha256(b"").hexdigest()
    assert all((r.base_sha256 == empty) == (r.n_assign + r.n_access + r.n_hex == 0) for r in rows)
