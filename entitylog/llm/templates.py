"""Benchmark decontamination by templates: finds copied and re-parameterised questions.

Words are compared in lower case without punctuation, in several forms: as they are, with typed
placeholders for numbers and units after numbers, with placeholders for names inside sentences too, and for
names that open sentences as well. The plain form finds copies whose capitals or line breaks differ, since
names are only known by their capitals. Windows of words from the benchmark are hash-joined with those of
the documents, and a window is found if any form matches. The values must then fit: within one occurrence, each value of the question is always replaced by the same value.
An occurrence is made of windows that lie about as far apart in the document as in the item, so a
worksheet may hold several versions of one question.

German writes all nouns with capitals, so capitals tell no names there: in windows with a German function
word, only numbers and units are replaced. At least half of a window's words must be left beside its placeholders;
otherwise the words count as they are.

An item counts as leaked when enough of its windows are found with consistent slots, or when the
document holds a long enough run of its words unchanged. Items
shorter than a window use one window of their full length; items of fewer than ``MIN_WORDS`` words
match nothing, since any text may hold them by chance.
NULL texts count as empty, NULL ids are kept as they are, repeated rows are judged once each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut, documents, keyed, whole_text
from entitylog.llm.words import keys_between, mixed, runs, window_keys, word_keys
from entitylog.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 5
LEAKED_SHARE = 0.6  # of an item's windows
COPIED_WORDS = 13  # so many words in a row are a copy, however long the item is
# Windows of the benchmark are also kept as a bit set of this fixed size, whatever the benchmark's size.
FILTER_BITS = 1 << 25

# Units of measure and money that may follow a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi mile miles inch inches foot feet meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts".split())

# Words that open sentences, mostly of questions, without being names.
OPENERS = frozenset(
    "a about after all also although an and another any are as assume at because before both but by calculate can choose complete compute "
    "consider could define describe determine did do does during each either estimate evaluate every explain express few find first for from "
    "give given had has have he hence her here his how however i identify if in is it its let list many more most my name next no not now of "
    "on once one or other our out over prove read round second select she should show simplify since so solve some state still suppose than "
    "that the their then there therefore these they this those through thus to two under until up use was we were what when where whether "
    "which while who whom whose why with without would write you your".split())

# German function words that are no words of other languages with the same letters.
GERMAN = frozenset(
    "aber auch auf aus bei beim bis das dass dem der dieser dieses durch ein eine einem einen einer eines für gibt haben hatte ihm ihr ihre ist "
    "jede jeden jeder jedes kann nach nicht noch oder pro sich sie sind über und unter viel viele vom welche welcher welches wenn werden "
    "wie wieviel wird wurde wurden zu zum zur zwischen".split())

# White space and punctuation beyond ASCII, such as curly quotes and no-break spaces.
BETWEEN = regex.compile(r"[^\p{L}\p{M}\p{N}\x00-\x7f]")

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) < 123) | (_BYTES >= 128)
_END = np.isin(_BYTES, list(b".!?"))
_STOP = _END | (_BYTES == 10)
_INNER = np.isin(_BYTES, list(b".,:/"))
# Keys of the placeholders. A word that opens a sentence and may be a name is marked OPENING, and takes the placeholder of a name.
NUMBER, UNIT, NAME, OPENING = np.uint64(1), np.uint64(2), np.uint64(3), np.uint64(4)
_UNIT_KEYS = np.sort(np.concatenate([word_keys(u.encode()) for u in UNITS]))
_OPENER_KEYS = np.sort(np.concatenate([word_keys(w.encode()) for w in OPENERS]))
_GERMAN_KEYS = np.sort(np.concatenate([word_keys(w.encode()) for w in GERMAN]))
CHUNK = 1_000_000


def _lowered(text: str) -> tuple[bytes, bytes]:
    """UTF-8 of the text and of the text in lower case, of equal length, with spaces for all marks beyond ASCII."""
    if not text.isascii():
        text = BETWEEN.sub(" ", text)
    data, low = text.encode("utf-8", "replace"), text.lower().encode("utf-8", "replace")
    if len(data) != len(low):  # a few letters change their length in lower case; they stay as they are
        low = "".join(c.lower() if len(c.lower().encode("utf-8", "replace")) == len(c.encode("utf-8", "replace")) else c for c in text).encode("utf-8", "replace")
    return data, low


def templates(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of many texts: the text each belongs to, its key in lower case, and the placeholder it may take (else 0)."""
    pairs = [_lowered(t) for t in texts]
    codes = np.frombuffer(b"\n".join(p[0] for p in pairs) + b"\n", np.uint8)
    low = np.frombuffer(b"\n".join(p[1] for p in pairs) + b"\n", np.uint8)
    digit = _DIGIT[codes]
    # 3.5, 1,000 and 12:30 are one number each.
    digit[1:-1] |= _INNER[codes[1:-1]] & digit[:-2] & digit[2:]
    # A digit next to a letter starts a word of its own.
    letter = _LETTER[codes]
    number_starts, number_ends = runs(digit)
    word_starts, word_ends = runs(letter)
    starts, ends = np.concatenate([number_starts, word_starts]), np.concatenate([number_ends, word_ends])
    order = starts.argsort(kind="stable")
    starts, ends = starts[order], ends[order]
    owner = np.searchsorted(np.cumsum([len(p[0]) + 1 for p in pairs]), starts, side="right")
    keys = keys_between(low, starts, ends)

    number = digit[starts]
    opens = _follows(_STOP[codes], starts, ends)
    capital = codes != low
    second = np.minimum(starts + 1 + (codes[starts] >= 128), len(codes) - 1)
    name = capital[np.minimum(starts + (codes[starts] >= 128), len(codes) - 1)] & ~(capital[second] & (second < ends))
    unit = np.zeros(len(starts), bool)
    after = np.flatnonzero(number[:-1] & ~number[1:]) + 1
    # A line may break between a number and its unit.
    unit[after] = np.isin(keys[after], _UNIT_KEYS) & ~_follows(_END[codes], starts, ends)[after] & (owner[after] == owner[after - 1])
    return owner, keys, np.select([number, unit, name & ~opens, name & ~np.isin(keys, _OPENER_KEYS)], [NUMBER, UNIT, NAME, OPENING], np.uint64(0))


def _follows(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a mark stands between a word and the one before; true for the first word."""
    count = np.concatenate([[0], np.cumsum(marks)])
    out = np.ones(len(starts), bool)
    out[1:] = count[starts[1:]] > count[ends[:-1]]
    return out


def _windows(texts: list[str], size: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """(text or -1 if the window spans two, keys by form, words, placeholders) of every window."""
    owner, words, kind = templates(texts)
    if len(words) < size:
        return np.empty(0, np.int64), [], np.empty((0, size), np.uint64), np.empty((0, size), np.uint64)
    inside = np.where(owner[:len(owner) - size + 1] == owner[size - 1:], owner[:len(owner) - size + 1], -1)
    parts = [np.lib.stride_tricks.sliding_window_view(x, size) for x in (words, kind)]

    def within(marked: np.ndarray) -> np.ndarray:
        """How many words of each window are marked."""
        count = np.concatenate([[0], np.cumsum(marked)])
        return count[size:] - count[:-size]

    def form(replaced: np.ndarray, otherwise: np.ndarray, allowed: np.ndarray | bool = True) -> np.ndarray:
        """Window keys with placeholders for the replaced words, where enough other words are left."""
        keys = mixed(window_keys(np.where(replaced, np.minimum(kind, NAME), words), size))
        return np.where(allowed & (2 * within(replaced) <= size), keys, otherwise)

    plain = mixed(window_keys(words, size))
    value = (kind == NUMBER) | (kind == UNIT)
    numbers = form(value, plain)
    # Both sides of a match share their function words, so they agree on the language.
    capitals_are_names = within(np.isin(words, _GERMAN_KEYS)) == 0
    named = form(value | (kind == NAME), numbers, capitals_are_names)
    # In the last form a word's place in its sentence does not matter, only the word itself.
    opened = form(value | ((kind == NAME) & ~np.isin(words, _OPENER_KEYS)) | (kind == OPENING), named, capitals_are_names)
    return inside, [plain, numbers, named, opened], *parts


def _hits(texts: pd.Series, sizes: list[int], present: np.ndarray):
    """Per text, its windows that may be the benchmark's: (size, key, place, words)."""
    out: list[list] = [[] for _ in range(len(texts))]
    lengths = texts.str.len().to_numpy()
    group = (np.cumsum(lengths) - lengths) // CHUNK
    for g in np.unique(group):
        rows = np.flatnonzero(group == g)
        for size in sizes:
            owner, forms, words, _ = _windows(texts.iloc[rows].tolist(), size)
            seen = set()
            for keys in forms:
                place = keys % np.uint64(FILTER_BITS)
                hit = np.flatnonzero((present[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool) & (owner >= 0))
                seen |= {(int(i), int(keys[i].view(np.int64))) for i in hit}
            for i, key in sorted(seen):
                out[rows[owner[i]]].append({"size": size, "key": key, "at": i, "found": words[i].view(np.int64).tolist()})
    return pd.Series(out)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, total, place, size, key, words, slots) of every window of every item, once for each key it has in some form."""
    @F.pandas_udf("array<struct<place:int, size:int, key:long, words:array<long>, slots:array<boolean>>>")
    def cut_up(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            size = min(window, len(templates([text])[0]))
            _, forms, words, kinds = _windows([text], size) if size >= MIN_WORDS else (None, [], [], [])
            out.append([{"place": i, "size": size, "key": key, "words": w.view(np.int64).tolist(), "slots": (k > 0).tolist()}
                        for i, (w, k) in enumerate(zip(np.ascontiguousarray(words), kinds, strict=True)) for key in sorted({int(f[i].view(np.int64)) for f in forms})])
        return pd.Series(out)

    items = benchmark.select("item_id", cut_up(whole_text(F.col("text"))).alias("w"))
    return items.select("item_id", F.array_max("w.place").alias("last"), F.explode("w").alias("w")).select("item_id", (F.col("last") + 1).alias("total"), "w.*")


def _fits(pairs: list[tuple[np.ndarray, np.ndarray]]) -> bool:
    """Whether each value of the item is always replaced by the same one."""
    given: dict[int, int] = {}
    return all(given.setdefault(a, g) == g for asked, found in pairs for a, g in zip(asked, found, strict=True))


def occurs(at: np.ndarray, place: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], needed: float, words: int) -> bool:
    """Whether ``needed`` of an item's windows are found with fitting values, in the whole document or in one occurrence.

    Window ``place`` of the item was found at word ``at``, with ``pairs`` of values. Words may be added or left out within
    an occurrence, so its windows may be shifted by up to half the item's ``words``.
    """
    if len(set(place.tolist())) >= needed and _fits(pairs):
        return True
    order = np.argsort(at - place, kind="stable")
    shifts = (at - place)[order].tolist()
    for shift in sorted(set(shifts)):
        near = range(bisect_left(shifts, shift - words // 2), bisect_right(shifts, shift + words // 2))
        # Each window where it is least shifted.
        chosen = {int(place[order[i]]): order[i] for i in sorted(near, key=lambda i: -abs(shifts[i] - shift))}
        if len(chosen) >= needed and _fits([pairs[i] for i in chosen.values()]):
            return True
    return False


def longest_run(at: np.ndarray, place: np.ndarray) -> int:
    """The most windows in a row that follow each other in both the document and the item."""
    if not len(at):
        return 0
    order = np.lexsort((place, at - place))
    starts = np.flatnonzero((np.diff((at - place)[order], prepend=0) != 0) | (np.diff(place[order], prepend=-2) != 1))
    return int(np.diff(starts, append=len(at)).max())


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", share: float = LEAKED_SHARE) -> DataFrame:
    """(key, item_id, share, verbatim) for every benchmark item found in a document."""
    wanted = cut(benchmark_windows(benchmark))
    sizes = [r[0] for r in wanted.select("size").distinct().collect()]  # at most WINDOW of them
    place = F.expr(f"pmod(key, {FILTER_BITS})")
    bits = wanted.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(key, {FILTER_BITS}) % 64 AS INT))")).alias("bits")).collect()
    present = np.zeros(FILTER_BITS // 64, np.int64)
    for word, some in bits:
        present[word] = some
    shared = docs.sparkSession.sparkContext.broadcast(present.view(np.uint64))

    @F.pandas_udf("array<struct<size:int, key:long, at:int, found:array<long>>>")
    def look_up(texts: pd.Series) -> pd.Series:
        return _hits(texts, sizes, shared.value)

    found = docs.select(F.col(key).alias("of"), F.monotonically_increasing_id().alias("row"), look_up(whole_text(F.col("text"))).alias("h"))
    found = cut(found.where(F.size("h") > 0)).select("of", "row", F.explode("h").alias("h")).select("of", "row", "h.*")
    # The values of an item's window against the words in their place in the document.
    slots = F.filter(F.arrays_zip("slots", F.col("words").alias("asked"), F.col("found").alias("given")), lambda p: p["slots"])
    pairs = F.transform(slots, lambda p: F.struct(p["asked"].alias("asked"), p["given"].alias("given")))
    matched = found.join(wanted, ["size", "key"]).withColumn("pairs", pairs).withColumn("same", F.col("words") == F.col("found"))
    hits = matched.groupBy("row", "of", "item_id", "total", "size").agg(
        F.size(F.collect_set("place")).alias("windows"),
        F.size(F.collect_set(F.when(F.col("same"), F.col("place")))).alias("verbatim"),
        F.collect_set(F.struct("at", "place", "same", "pairs")).alias("hits"))

    @F.pandas_udf("boolean")
    def fitting(at: pd.Series, place: pd.Series, asked: pd.Series, given: pd.Series, total: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([occurs(a, p, list(zip(x, y, strict=True)), share * n, n + s - 1) for a, p, x, y, n, s in zip(at, place, asked, given, total, size, strict=True)])

    @F.pandas_udf("int")
    def run(at: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([longest_run(a, p) for a, p in zip(at, place, strict=True)], dtype="int32")

    values = [F.transform("hits", lambda h: h["pairs"]["asked"]), F.transform("hits", lambda h: h["pairs"]["given"])]
    copies = F.filter("hits", lambda h: h["same"])
    enough, copied = F.col("windows") >= share * F.col("total"), F.col("verbatim") + F.col("size") > COPIED_WORDS
    judged = hits.where(enough | copied).select(
        "*", fitting("hits.at", "hits.place", *values, "total", "size").alias("fits"), run(copies["at"], copies["place"]).alias("run"))
    exact = (F.col("verbatim") >= share * F.col("total")) | (F.col("run") + F.col("size") > COPIED_WORDS)
    return judged.where(exact | F.col("fits")).select(
        F.col("of").alias(key), "item_id", (F.col("windows") / F.col("total")).alias("share"), exact.alias("verbatim"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, copied or with other numbers, names and units."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    rows = docs.select(F.md5(whole_text(F.col("text"))).alias("text_key"), "text")
    leaked = cut(find_leaks(rows, benchmark, "text_key").select("text_key").distinct())
    return keyed(docs).join(leaked, "text_key", "left_anti").select("doc.*")
