"""Subword lattice scores of small made-up texts, compared with all segmentations written out."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

from entitylog.llm import lattice
from entitylog.llm.lattice import MARK, Pieces


@pytest.fixture
def tiny() -> Pieces:
    logs = {MARK: -1.0, f"{MARK}a": -2.0, "a": -1.5, "b": -2.5, "ab": -1.2, "aba": -3.0, "bab": -4.0}
    return Pieces(logs, [-5.0] * 256, -3.0)


def _segmentations(model: Pieces, word: str) -> list[tuple[list[str], float]]:
    if not word:
        return [([], 0.0)]
    out = []
    for i in range(1, len(word) + 1):
        piece = word[:i]
        log = model.logs.get(piece, -5.0 * len(piece.encode()) if i == 1 else None)
        if log is not None:
            out += [([piece, *rest], log + more) for rest, more in _segmentations(model, word[i:])]
    return out


WORDS = ["a", "abab", "babababab", "aéb", "é", "xx", "abxab", "abxa", "abxab", ""]


def test_sum_over_all_segmentations(tiny):
    want, wanted_bytes, walk = Counter(), Counter(), lattice.Walk(tiny, counting=True)
    for word in WORDS:
        ways = _segmentations(tiny, MARK + word)
        total = sum(math.exp(log) for _, log in ways)
        assert math.isclose(walk.to(word, 3), math.log(total), rel_tol=1e-12)
        for pieces, log in ways:
            for piece in pieces:
                (want if piece in tiny.logs else wanted_bytes)[piece] += 3 * math.exp(log) / total
    walk.leave()
    assert all(math.isclose(walk.pieces[p], want[p], abs_tol=1e-12) for p in tiny.logs)
    assert math.isclose(sum(walk.raw), sum(n * len(p.encode()) for p, n in wanted_bytes.items()), abs_tol=1e-12)


def _texts() -> list[tuple]:
    words = ["The", "the", "cat", "Überall", "sat down", "x" * 3000, "<0x41>", "梦", "ÉCOLE", "a\x0bb"]
    texts = [" ".join(words[i % 7:i % 10 + 2]) + "\n" * (i % 3) for i in range(60)]
    return [(i, t, "none", 1.5) for i, t in enumerate([None, "", "  \t ", *texts])] + [(None, "no id", None, None), (5, texts[2], None, None)]


@pytest.mark.parametrize("common", [1, 1_000_000])
def test_scores_match_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(lattice, "COMMON", common)  # with 1, every word takes the way of rare words
    rows = _texts()
    found = lattice.score_texts(spark.createDataFrame(rows, "doc_id long, text string, word string, score double")).collect()

    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [""]

    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, *_ in rows}
    counts = Counter(t for i, text, *_ in rows if not held[i] for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i or -1, held[i], len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
                   round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens(text)), 6)) for i, text, *_ in rows)
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)


def test_learning_raises_the_score_of_held_out_texts(spark):
    prior = lattice.vocabulary(lattice.vocabulary_path())
    texts = [(i, f"der hund und die katze {'und' if i % 2 else 'oder'} das haus") for i in range(200)]
    found = lattice.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).where("held_out").collect()
    assert found
    for r in found:
        before = (sum(lattice.Walk(prior).to(w) for w in texts[r.doc_id][1].split()) + prior.end) / lattice.LN10
        assert r.score > before
    assert lattice.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
