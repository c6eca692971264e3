"""Operators that compare texts or follow links: checked against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from entitylog.llm import components, hosts, repeats, similarity, templates, warc
from entitylog.session import work_dir


def _near_copies(count: int) -> list[tuple[int, str | None]]:
    """Made-up texts: groups of near copies, exact copies, empty and NULL texts."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    bases = [rng.choices(words, k=rng.randrange(3, 120)) for _ in range(8)]
    rows = []
    for i in range(count):
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, None if i % 29 == 0 else "" if i % 31 == 0 else " ".join(text)))
    return rows


def _classes(rows, similarity_at_least: float):
    """Class and number of similar documents by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    texts, links, root = {i: t or "" for i, t in rows}, dict.fromkeys(sets, 0), {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and (texts[i] == texts[j] or (both and both / len(sets[i] | sets[j]) >= similarity_at_least)):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [1000, 7])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", block)  # small blocks cut every group apart
    rows = _near_copies(150)
    docs, texts = similarity.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999)
    found = {r.doc_id: (r.class_id, r.links) for r in docs.join(texts, "text_key").collect()}
    want = _classes(rows, 0.8)
    assert found == want
    kept = similarity.keep_one(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int"))
    assert kept.columns == ["doc_id", "text", "id"]
    assert kept.count() == len({c for c, _ in want.values()})


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def _removed(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    return out


def test_repeated_passages_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 700)  # so that texts are read in pieces
    rng = random.Random(7)
    bases = ["".join(rng.choices("abc d", k=400)) for _ in range(6)]
    rows = []
    for i in range(120):
        text = "a" * 400 if i % 17 == 0 else "wort " * 60 if i % 19 == 0 else ""
        for _ in range(rng.randrange(5)):
            at, part = rng.randrange(300), rng.choice(bases)
            text += part[at:at + rng.randrange(1, 300)] + rng.choice(["", "é", "XY"])
        rows.append((i, None if i % 23 == 0 else text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r[0]: tuple(r[1:]) for r in repeats.kept_bytes(docs).collect()} == _removed(rows)
    # A repeated row is the same document, not an earlier one.
    twice = spark.createDataFrame([(1, bases[0]), (1, bases[0])], "doc_id long, text string")
    assert [r.n_removed for r in repeats.kept_bytes(twice).collect()] == [0, 0]
    assert repeats.kept_bytes(docs.where("false")).count() == 0


def test_leaks_are_found_with_other_values(spark):
    # Made-up questions.
    items = spark.createDataFrame([
        (1, "If Tom buys 12 apples and 7 pears for Anna at 3 dollars each how much does Tom pay in total"), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "So. If Peter buys 15 apples and 9 pears for Maria at 5 euros each how much does Peter pay in total. Yes"),
        (2, "If Peter buys 15 apples and 9 pears for Maria at 5 euros each how much does Karl pay in total"),  # Tom cannot be both
        (3, "IF TOM? " + "if Tom buys 12 apples and 7 pears for Anna at 3 dollars each how much does Tom pay in total"),
        (4, None), (5, "apples and pears")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in templates.find_leaks(docs, items).collect()}
    assert found == {(1, 1): False, (3, 1): True}
    assert sorted(r.doc_id for r in templates.drop_leaks(docs, items).collect()) == [2, 4, 5]
    assert templates.find_leaks(docs, items.where("false")).count() == 0


def test_copies_in_other_case_or_lines_are_leaks(spark):
    # A made-up question.
    question = "If Tom buys 12 apples and 7 pears for Anna at 3 dollars each how much does Tom pay in total"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, question.lower()), (2, question.replace("for Anna", "for\nAnna")), (3, question.upper()), (4, question.replace(" ", "\n")),
        (5, question.lower().replace("12", "15").replace("3 dollars", "4\neuros"))], "doc_id long, text string")
    found = {r.doc_id: (r.share, r.verbatim) for r in templates.find_leaks(docs, items).collect()}
    assert found == {1: (1.0, True), 2: (1.0, True), 3: (1.0, True), 4: (1.0, True), 5: (1.0, False)}


def test_versions_of_one_question_are_judged_apart(spark):
    # Made-up questions.
    question = "If {} buys {} apples and 7 pears for Anna at 3 dollars each how much does {} pay in total"
    items = spark.createDataFrame([(1, question.format("Tom", 12, "Tom"))], "item_id long, text string")
    peter, karl = question.format("Peter", 15, "Peter"), question.format("Karl", 20, "Karl")
    longer = karl.replace("each", "for each one")
    mixed = question.format("Peter", 15, "Karl").replace("7", "9")
    docs = spark.createDataFrame([(1, f"{peter}. {karl}."), (2, f"{peter}. Next. {longer}."), (3, f"{mixed}. {mixed}.")], "doc_id long, text string")
    assert sorted(r.doc_id for r in templates.find_leaks(docs, items).collect()) == [1, 2]


def test_names_that_open_questions_are_replaced(spark):
    # Made-up questions.
    items = spark.createDataFrame([
        (1, "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have?"), (2, "Maria reads 12 pages every day"),
        (3, "Who is the mayor of Springfield")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Anna has 5 apples. Anna buys 6 more apples. How many apples does Anna have?"), (2, "Question: Karl reads 20 pages every day."),
        (3, "Anna has 5 apples. Karl buys 6 more apples. How many apples does Maria have?"), (4, "Quimby is the mayor of Springfield")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()) == [(1, 1), (2, 2)]


def test_german_nouns_are_no_names(spark):
    # Made-up questions.
    items = spark.createDataFrame([(1, "Ein Bauer hat 12 Kühe und kauft für sein Geld noch 3 Schafe. Wie viele Tiere hat der Bauer?")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Ein Lehrer hat 12 Bücher und kauft für sein Papier noch 3 Hefte. Wie viele Seiten hat der Lehrer?"),
        (2, "Ein Bauer hat 15 Kühe und kauft für sein Geld noch 4 Schafe. Wie viele Tiere hat der Bauer?")], "doc_id long, text string")
    assert [r.doc_id for r in templates.find_leaks(docs, items).collect()] == [2]


def test_marks_beyond_ascii_part_words(spark):
    # A made-up question.
    question = "Which of the rivers near Oldtown is the longest"
    items = spark.createDataFrame([(1, question), (2, "Why"), (3, "The longest of")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"He asked:\u201c{question}\u201d\u2014and left"), (2, question.replace(" ", "\u00a0")), (3, "Why? The longest of all.")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()) == [(1, 1), (2, 1)]


def test_windows_of_placeholders_match_nothing(spark):
    # Made-up rows of a table.
    items = spark.createDataFrame([(1, "5 km 3 h 12 kg 7 cm 9 g")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "1 mm 2 s 4 lb 6 ft 8 oz"), (2, "so 5 km 3 h 12 kg 7 cm 9 g")], "doc_id long, text string")
    assert [r.doc_id for r in templates.find_leaks(docs, items).collect()] == [2]


def test_copied_questions_are_found_as_by_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["pear", "Tom", "12", "the", "km", "über", "Haus", "runs", "7", "and"]
    asked = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 20))) for _ in range(30)]
    texts = [" ".join([*rng.choices(vocabulary, k=5), *(rng.choice(asked).split() if i % 2 else []), *rng.choices(vocabulary, k=5)]) for i in range(60)]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def is_copied(item: list[str], text: list[str]) -> bool:
        """At least 0.6 of the item's windows of up to 8 words occur in the text, or 13 words in a row do."""
        def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
            return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]

        size = min(8, len(item))
        own, there = windows(item, size), set(windows(text, size))
        return size >= 5 and (sum(w in there for w in own) >= 0.6 * len(own) or bool(set(windows(item, 13)) & set(windows(text, 13))))

    found = {(r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).where("verbatim").collect()}
    assert found == {(d, i) for d, t in enumerate(texts) for i, a in enumerate(asked) if is_copied(a.lower().split(), t.lower().split())}
    assert len(found) >= 20


def test_long_runs_of_a_question_are_leaks(spark):
    words = [f"{a}{b}" for a in ("ba", "de", "ki", "lo", "mu", "na") for b in "bcdfghklmn"][:59]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    parts = [words[:38], words[20:33], words[20:32], words[:12] + ["other"] + words[12:24]]
    docs = spark.createDataFrame([(i, " ".join(["so", *part, "yes"])) for i, part in enumerate(parts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.verbatim) for r in templates.find_leaks(docs, items).collect()) == [(0, True), (1, True)]
    assert templates.longest_run(np.array([4, 5, 6, 9, 0]), np.array([0, 1, 2, 5, 0])) == 3


def test_urls_by_rule_and_by_links(spark):
    good, bad = "https://good.example.com/x", "https://bad.example.net/es/1"
    pages = spark.createDataFrame([
        (1, good, '<a href="https://friend.example.org/">'), (2, bad, ""), (3, "http://LINKER.example.org?q", f"<a href='{bad}'>"),
        (4, "https://friend.example.org/a?b#c", None), (5, None, "x"), (6, "no scheme", "x"), (7, "https://www.example.com/en/1", "")],
        "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.filter_urls(pages).collect()}
    assert rows == {
        1: ("good.example.com", "/x", "com/", "allow"), 2: ("bad.example.net", "/es/1", "net/es/", "block"),
        3: ("linker.example.org", "", None, "block"), 4: ("friend.example.org", "/a", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("www.example.com", "/en/1", "www.example.com/en/", "allow")}


def test_one_blocked_page_condemns_no_other_hosts(spark):
    urls = ["http://tiny.example.net/es/1", *[f"http://h{i}.example.net/{lang}/1" for i in range(5) for lang in ("en", "de", "en", "es")],
            "http://bad.example.net/en/1", *["http://bad.example.net/fr/1"] * 3]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    free = hosts.filter_urls(pages).where("rule IS NULL").collect()
    assert {(r.host, r.verdict) for r in free} == {(f"h{i}.example.net", "allow") for i in range(5)} | {("bad.example.net", "block")}


def test_trust_reaches_hosts_many_links_away(spark):
    names = ["start.example.com", *[f"h{i}.example.org" for i in range(12)]]
    pages = spark.createDataFrame([
        (i, f"http://{a}/", f"<a href='http://{b}/'>") for i, (a, b) in enumerate(zip(names, [*names[1:], ""], strict=True))], "page_id long, url string, html string")
    assert all(r.trust > 0 for r in hosts.filter_urls(pages).collect())


def test_archives_round_trip_and_filter(spark):
    warc.register(spark)
    long = "ü" * 800
    pages = spark.createDataFrame([(1, "http://a/1\n", long), (2, "u", long), (3, None, None), (4, "u", "short"), (5, "u", "short")], "page_id long, url string, html string")
    path = work_dir(spark, "test-archive")
    warc.page_records(pages).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    rows = {r.record_id: r for r in records.collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        "<urn:page:1>": ("revisit", "<urn:page:2>", 1600), "<urn:page:2>": ("response", None, 1600),
        "<urn:page:3>": ("response", None, 0), "<urn:page:4>": ("response", None, 5), "<urn:page:5>": ("response", None, 5)}
    assert bytes(rows["<urn:page:2>"].payload).decode() == long
    assert rows["<urn:page:1>"].payload_digest == hashlib.sha1(long.encode()).hexdigest()
    assert [r.record_id for r in records.where("record_type = 'revisit'").collect()] == ["<urn:page:1>"]
    assert spark.read.format("warc").option("payload", "false").load(path).where("payload IS NOT NULL").count() == 0


def test_every_append_to_an_archive_is_kept(spark, tmp_path):
    warc.register(spark)
    path = str(tmp_path)
    # A made-up archive of another writer: a digest of another kind, and an HTTP length that is no number.
    block = "HTTP/1.1 200 OK\r\nContent-Length: many\r\n\r\nbody"
    foreign = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:other>\r\nWARC-Payload-Digest: md5:xyz\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    (tmp_path / "other.warc").write_text(foreign, newline="")

    def write(page_id: int, mode: str) -> set[str]:
        page = spark.createDataFrame([(page_id, "u", "text")], "page_id long, url string, html string")
        warc.page_records(page).write.format("warc").mode(mode).save(path)
        return {r.record_id for r in spark.read.format("warc").load(path).collect()}

    assert [tuple(r) for r in spark.read.format("warc").load(path).collect()] == [("response", "<urn:other>", None, None, 4, None, b"body")]
    assert write(1, "append") == {"<urn:other>", "<urn:page:1>"}
    assert write(2, "append") == {"<urn:other>", "<urn:page:1>", "<urn:page:2>"}
    (tmp_path / ("0" * 32 + ".warc.gz")).write_bytes(b"left by a lost task")
    assert write(3, "append") == {"<urn:other>", "<urn:page:1>", "<urn:page:2>", "<urn:page:3>"}
    assert write(4, "overwrite") == {"<urn:page:4>"}
    assert write(5, "append") == {"<urn:page:4>", "<urn:page:5>"}


def test_pipeline_keeps_columns(spark):
    import corpus_pipeline

    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tokens = corpus_pipeline.run(spark, data)
    assert tokens.count() > 0 and "tokens" in tokens.columns


def test_pipeline_sends_long_texts_in_small_batches(spark):
    import corpus_pipeline

    @F.pandas_udf("int")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    # Made-up texts of a megabyte each, in one partition.
    docs = spark.range(0, 30, 1, 1).selectExpr("id AS doc_id", "'en' AS lang", "'made up' AS source", "repeat('word ', 200000) AS text")
    spark.conf.unset(corpus_pipeline.BATCH_KEY)
    corpus_pipeline.encode_tokens(spark, docs, "")
    assert docs.select(together("text").alias("n")).agg(F.max("n")).first()[0] < 10
