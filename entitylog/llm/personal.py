"""Personal data in texts: fixed patterns, and a trained tagger for the forms they miss.

The patterns find emails, IP addresses, payment cards and phone numbers. Their spans
in a bounded sample of documents, partly rewritten in other common notations, train a character
tagger (see ``tagger``), which then adds spans such as phone numbers without a plus sign.

Every kind of personal data has a digit or an ``@``. So the tags of a span are only
allowed near such a character, with the words cut at either end read whole, and text far from any is
not tagged. The other parts of a text are read in overlapping windows. Each
character takes the scores of the window it is most central in, and one best path is found over the joined scores.

NULL texts count as empty. Without any span to learn from, only the patterns are used. Repeated rows are judged
once each, and only the named columns are read.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import documents, drawn, whole_text
from entitylog.llm.tagger import Tagger

KINDS = ["email", "ip", "card", "phone"]
TRAINING_DOCS, TRAINING_WINDOWS, STEPS = 20_000, 1_500, 160
WINDOW, MARGIN = 64, 24  # length of a window, and how far from a digit or @ the last word of a span may start

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start. Time is linear in the text."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at), at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if not ANCHOR.search(text):
        return found
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                found.append((1, start, start + size))
            start += size + 1
    found += [(2, m.start(), m.end()) for m in DIGITS.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# Character classes: letters and digits by kind, marks that occur in personal data one by one.
_MARKS = "\n @.-+()_%/:,=\"'#;*[]"
_CLASSES = len(_MARKS) + 6
_CLASS_OF = np.full(129, len(_MARKS) + 1, np.int8)
for _i, _c in enumerate(_MARKS):
    _CLASS_OF[ord(_c)] = _i + 1
_CLASS_OF[48:58], _CLASS_OF[65:91], _CLASS_OF[97:123] = len(_MARKS) + 2, len(_MARKS) + 3, len(_MARKS) + 4
_CLASS_OF[128] = len(_MARKS) + 5
PAD = 0


def classes(text: str) -> np.ndarray:
    return _CLASS_OF[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)]


def _rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same datum in another notation."""
    digits, way = _digits(text), rng.integers(3)
    if kind == 0:
        return [text, text.replace("@", " @ "), text.replace("@", "(@)")][way]
    if kind == 1:
        return text
    if kind == 2:
        sep = " -."[way]
        return sep.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return [f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"{local[:3]}.{local[3:6]}.{local[6:]}"][way]


def training_windows(text: str, seed: int) -> list[tuple[list[int], list[int]]]:
    """Windows (classes, tags) around the labelled spans of a text, as written and rewritten, and around other digits."""
    rng, spans, out = np.random.default_rng(seed), base_spans(text), []

    def add(left: str, middle: str, right: str, kind: int | None) -> None:
        left = left[-int(rng.integers(4, WINDOW - 8)):]
        tags = [0] * len(left) + ([2 * kind + 1] + [2 * kind + 2] * (len(middle) - 1) if kind is not None else [0] * len(middle)) + [0] * len(right)
        chars = classes(left + middle + right).tolist()
        out.append(tuple((x + [0] * WINDOW)[:WINDOW] for x in (chars, tags)))

    inside = np.zeros(len(text) + 1, bool)
    for kind, start, end in spans:
        inside[start:end] = True
    for kind, start, end in spans:
        near = slice(max(0, start - WINDOW), start), slice(end, end + WINDOW)
        if not (inside[near[0]].any() or inside[near[1]].any()):
            add(text[near[0]], text[start:end], text[near[1]], kind)
            add(text[near[0]], _rewritten(kind, text[start:end], rng), text[near[1]], kind)
            # Other numbers in the same place are no personal data.
            other = str(rng.choice(["{}", "{}.{}", "{}-{}-{}", "v{}.{}.{}", "{}:{}", "{}/{}", "{},{}"])).format(*rng.integers(1, 3000, 3))
            add(text[near[0]], other, text[near[1]], None)
    for m in re.finditer(r"[\w.]*[0-9][\w.]*", text):
        start, end = max(0, m.start() - 20), m.end() + 20
        if not inside[start:end].any():
            add(text[start:m.start()], m[0], text[m.end():end], None)
    return out


def train(docs: DataFrame, sample: int = TRAINING_DOCS, windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger trained on at most ``windows`` windows from a hashed sample of about ``sample`` documents."""
    @F.pandas_udf("array<struct<chars:array<int>, tags:array<int>>>")
    def labelled(texts: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series([[{"chars": c, "tags": t} for c, t in training_windows(text, int(seed))] for text, seed in zip(texts, seeds, strict=True)])

    share = min(1.0, sample / max(docs.count(), 1))
    text = whole_text(F.col("text"))
    some = docs.where(drawn(F.col("text"), share)).where(text.rlike("[0-9@]"))
    found = some.select(F.explode(labelled(text, F.crc32(text))).alias("w")).select("w.*")
    table = found.orderBy(F.xxhash64("chars"), "tags").limit(windows).toPandas()
    if not len(table) or not max(map(max, table["tags"])):
        return None
    model = Tagger(_CLASSES, 2 * len(KINDS) + 1)
    model.fit(np.array(table["chars"].tolist()), np.array(table["tags"].tolist()), STEPS)
    return model


def _regions(text: str) -> list[tuple[int, int]]:
    """The stretches of text near a digit or ``@``, up to the ends of their words."""
    near: list[list[int]] = []
    for m in ANCHOR.finditer(text):
        if near and m.start() - MARGIN <= near[-1][1]:
            near[-1][1] = m.start() + MARGIN
        else:
            near.append([max(0, m.start() - MARGIN), m.start() + MARGIN])
    out: list[tuple[int, int]] = []
    for start, end in near:
        done = out[-1][1] if out else 0
        if end <= done:
            continue
        while start > done and not (text[start].isspace() or text[start - 1].isspace()):
            start -= 1
        rest = WORD.match(text, end - 1)  # nothing if the last character is a space
        end = min(rest.end() if rest else end, len(text))
        if out and start <= done:
            start = out.pop()[0]
        out.append((start, end))
    return out


def _plausible(kind: int, text: str) -> bool:
    digits = len(_digits(text))
    return ["@" in text and "." in text, text.count(".") == 3, 15 <= digits <= 19, 9 <= digits <= 15][kind]


def tagged_spans(model: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text."""
    where = [(i, a, b) for i, text in enumerate(texts) for a, b in _regions(text)]
    where.sort(key=lambda w: w[2] - w[1])
    out: list[list[Span]] = [[] for _ in texts]
    at = 0
    while at < len(where):
        longest = where[min(at + 512, len(where)) - 1]
        some = where[at:at + max(1, min(512, 200_000 // (longest[2] - longest[1])))]
        at += len(some)
        lengths = np.array([b - a for _, a, b in some])
        half = WINDOW // 2
        steps = max(1, -(-int(lengths.max()) // half))
        chars = np.full((len(some), (steps + 1) * half), PAD, np.int8)
        for row, (i, a, b) in enumerate(some):
            chars[row, half // 2:half // 2 + b - a] = classes(texts[i][a:b])
        windows = np.lib.stride_tricks.sliding_window_view(chars, WINDOW, axis=1)[:, ::half].reshape(-1, WINDOW)
        # The middle half of every window is kept; together they cover the region.
        scores = model.emissions(windows)[half // 2:half // 2 + half].reshape(half, len(some), -1, 2 * len(KINDS) + 1)
        scores = scores.transpose(2, 0, 1, 3).reshape(-1, len(some), 2 * len(KINDS) + 1)
        for row, tags in enumerate(model.best_path(scores, lengths)):
            i, a, b = some[row]
            starts = np.flatnonzero(tags % 2 == 1)
            for start in starts:
                kind, end = int(tags[start]) // 2, start + 1
                while end < b - a and tags[end] == 2 * kind + 2:
                    end += 1
                if _plausible(kind, texts[i][a + start:a + end]):
                    out[i].append((kind, int(a + start), int(a + end)))
    return out


def find_personal(texts: list[str], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the tagger adds apart from them."""
    base = [base_spans(t) for t in texts]
    more = tagged_spans(model, texts) if model else [[] for _ in texts]
    return [(known, [s for s in new if not any(s[1] < end and start < s[2] for _, start, end in known)]) for known, new in zip(base, more, strict=True)]


def personal_spans(text: Column, model: Tagger | None) -> Column:
    """(kind, start, end, added) of all personal data of a text, ordered by kind and start."""
    @F.pandas_udf("array<struct<kind:int, start:int, end:int, added:boolean>>")
    def compute(texts: pd.Series) -> pd.Series:
        found = find_personal(texts.tolist(), model)
        return pd.Series([[{"kind": k, "start": a, "end": b, "added": new} for k, a, b, new in sorted([*((*s, False) for s in known), *((*s, True) for s in more)])]
                          for known, more in found])

    return compute(whole_text(text))


def personal_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(docs)).alias("found"))
    names = ", ".join(f"'{k}'" for k in KINDS)
    base = "filter(found, s -> NOT s.added)"

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"

    counts = [F.expr(f"CAST(size(filter(found, s -> s.kind = {i} AND NOT s.added)) AS LONG) AS n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.expr(f"sha2({listed(base)}, 256) AS base_sha256"), F.expr(f"{listed('found')} AS spans"))
