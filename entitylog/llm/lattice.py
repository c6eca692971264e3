"""Language-model scores from all ways to cut a text into subwords.

A text is its words, each with a mark before it, then one end. The model draws pieces of an existing subword vocabulary independently, so
a text's probability is the sum over all segmentations, found by a forward recursion in logarithms. Pieces never cross words: each
distinct word of the corpus is summed once, whatever its number of uses.

The vocabulary's own scores give the first weights. They are then fitted to the training texts by expectation maximisation on
the counted words, and stay as a prior, so every text has a probability above zero.

Words are runs of characters other than the six ASCII white-space characters, with A to Z in lower case. A NULL text counts as
empty: an end alone. Rows without a document id are learned from. Repeated rows are scored and counted once each; without any
training text all weights are the vocabulary's. Only the named columns are read.
"""

from __future__ import annotations

import math
import os
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import exp
from math import log as log_of

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut, documents, whole_text

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁"
FITS = 2
# Words that make up more than one token in this many are looked up without a shuffle; there are at most this many.
COMMON = 1_000_000
LONGEST_COMMON = 64
LN10 = math.log(10)


@dataclass(frozen=True)
class Pieces:
    """Natural logarithms of piece probabilities. ``raw`` holds the 256 byte pieces, for characters without a piece of their own."""

    logs: dict[str, float]
    raw: list[float]
    end: float

    @cached_property
    def endings(self) -> dict[str, float | None]:
        """Every piece with its logarithm, and every ending of a piece that is none itself with None."""
        return {p[i:]: None for p in self.logs for i in range(1, len(p))} | self.logs


class Walk:
    """Forward sums over the segmentations of marked words, one word after the other.

    A sum depends on what stands before it alone, so a word takes over the sums of the beginning it shares with the word
    before. Sorted words therefore cost one step per new beginning. With ``counting``, the expected uses of every piece are
    gathered in ``pieces`` and ``raw``; uses within a shared beginning are handed on once, when the walk leaves it.
    """

    def __init__(self, model: Pieces, counting: bool = False):
        self.model, self.word, self.sums = model, "", [0.0]
        # For every place: the last pieces on the ways to it, as (logarithm of all ways through the piece, start, piece).
        self.ways: list[list[tuple[float, int, str]]] = [[]]
        self.share = [0.0]
        self.pieces, self.raw = dict.fromkeys(model.logs, 0.0) if counting else {}, [0.0] * 256

    def to(self, word: str, times: int = 0) -> float:
        """The logarithm of the word's probability; ``times`` are its uses to count."""
        word, same = MARK + word, 0
        for old, new in zip(self.word, word):
            if old != new:
                break
            same += 1
        self.leave(same)
        sums, look_up = self.sums, self.model.endings.get
        for stop in range(same + 1, len(word) + 1):
            here = []
            for start in range(stop - 1, -1, -1):
                piece = word[start:stop]
                log = look_up(piece, False)
                if log:
                    here.append((sums[start] + log, start, piece))
                elif log is False:
                    break
            if not here or here[0][1] != stop - 1:  # no piece for this character
                here.append((sums[stop - 1] + sum(self.model.raw[b] for b in word[stop - 1].encode("utf-8", "replace")), stop - 1, ""))
            if len(here) == 1:
                sums.append(here[0][0])
            else:
                most = max(here)[0]
                sums.append(most + log_of(sum([exp(way[0] - most) for way in here])))
            self.ways.append(here)
            self.share.append(0.0)
        self.word = word
        self.share[-1] += times
        return sums[-1]

    def leave(self, kept: int = 0) -> None:
        """Go back to the first ``kept`` characters and hand on the uses counted behind them."""
        for stop in range(len(self.word), kept, -1):
            uses, norm, ways = self.share.pop(), self.sums.pop(), self.ways.pop()
            for way, start, piece in ways if uses else ():
                part = uses * exp(way - norm)
                self.share[start] += part
                if piece:
                    self.pieces[piece] += part
                else:
                    for b in self.word[start].encode("utf-8", "replace"):
                        self.raw[b] += part
        self.word = self.word[:kept]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Pieces:
    """The pieces of a SentencePiece file that lower-cased words can hold, weighted by their scores.

    Scores of a unigram vocabulary are logarithms. Whole numbers are ranks, as merges give them; they are weighted by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {p: model.get_score(i) for i in ids if not set(p := model.id_to_piece(i)) & set(string.ascii_uppercase) and MARK not in p[1:]}
    ranked = all(float(s).is_integer() for s in scores.values())
    weights = {p: 1 / (2 - s) if ranked else math.exp(s) for p, s in scores.items()}
    # A byte is as likely as the rarest piece, and so is the end.
    least = min(weights.values())
    total = sum(weights.values()) + 257 * least
    return Pieces({p: math.log(w / total) for p, w in weights.items()}, [math.log(least / total)] * 256, math.log(least / total))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def refit(model: Pieces, prior: Pieces, words: DataFrame, texts: int) -> Pieces:
    """One round of expectation maximisation over the counted words and as many ends as ``texts``.

    The prior counts as much as one use of every piece. Tasks return one row per piece, so the driver gets no more than the vocabulary.
    """
    pieces_schema = pa.schema({"piece": pa.string(), "code": pa.int64(), "uses": pa.float64()})

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk(model, counting=True)
        for batch in batches:
            for word, times in zip(batch["word"].to_pylist(), batch["learned"].to_pylist(), strict=True):
                walk.to(word, times)
        walk.leave()
        used = [(piece, -1, uses) for piece, uses in walk.pieces.items() if uses] + [(None, b, uses) for b, uses in enumerate(walk.raw) if uses]
        yield pa.RecordBatch.from_pylist([dict(zip(("piece", "code", "uses"), row, strict=True)) for row in used], pieces_schema)

    uses = words.where("learned > 0").select("word", "learned").mapInArrow(compute, "piece string, code long, uses double")
    found = uses.groupBy("piece", "code").agg(F.sum("uses").alias("uses")).collect()
    pieces, raw = {r.piece: r.uses for r in found if r.piece}, {r.code: r.uses for r in found if not r.piece}
    strength = len(prior.logs) + 257
    total = math.log(sum(pieces.values()) + sum(raw.values()) + texts + strength)

    def weigh(used: float, log: float) -> float:
        return math.log(used + strength * math.exp(log)) - total

    return Pieces({p: weigh(pieces.get(p, 0), log) for p, log in prior.logs.items()},
                  [weigh(raw.get(b, 0), log) for b, log in enumerate(prior.raw)], weigh(texts, prior.end))


def count_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """``(word, uses, learned)`` for every distinct word: its uses in all texts and in those to learn from."""
    words = docs.select((~held_out).cast("long").alias("learned"), F.explode(F.split(whole_text(F.col("text")), "[ \\t-\\r]+")).alias("word"))
    raw = words.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("uses"), F.sum("learned").alias("learned"))
    # Lower case after counting: far fewer strings to change.
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return raw.groupBy(lower.alias("word")).agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned"))


def _look_up(text: Column, common: dict[bytes, tuple[int, float, float]], spark: SparkSession) -> Column:
    """Sums over a text's common words; ``rest`` holds its other words."""
    shared = spark.sparkContext.broadcast(common)

    def sums(text: str) -> tuple[int, int, float, float, str]:
        known, base, score, rest, table = 0, 0.0, 0.0, [], shared.value
        words = text.encode("utf-8", "replace").lower().split()
        for word, times in Counter(words).items():
            found = table.get(word)
            if found is None:
                rest += [word] * times
            else:
                known += times * found[0]
                base += times * found[1]
                score += times * found[2]
        return len(words), known, base, score, b" ".join(rest).decode()

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rest string")
    def compute(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sums, texts), columns=["n_tokens", "n_known", "base", "score", "rest"])

    return compute(whole_text(text))


def held_out(doc_id: Column) -> Column:
    """Rows never learned from: a fifth of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every document with the logarithm (base 10) of its text's probability.

    ``base_score`` treats words as units, counted in the training texts with half a use added; ``score`` sums over all segmentations.
    """
    spark, path = docs.sparkSession, path or vocabulary_path()
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    texts = docs.where("not held_out").count()
    words = cut(count_words(docs, F.col("held_out")).sortWithinPartitions("word"))
    facts = words.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.sum("uses")).first()
    tokens, distinct, uses = (facts[0] or 0) + texts, facts[1] + bool(texts), facts[2] or 0
    prior = vocabulary(path)
    model = prior
    for _ in range(FITS if texts else 0):
        model = refit(model, prior, words, texts)

    @F.pandas_udf("double")
    def log_probability(column: pd.Series) -> pd.Series:
        walk = Walk(model)
        return pd.Series([walk.to(w) / LN10 for w in column], dtype=float)

    def base(count: Column | float) -> Column:
        return F.log10((F.lit(count) + 0.5) / (tokens + 0.5 * (distinct + 1)))

    scored = words.select("word", "uses", (F.col("learned") > 0).cast("long").alias("known"), base(F.col("learned")).alias("base"))
    often = (F.col("uses") * COMMON > uses) & (F.octet_length("word") <= LONGEST_COMMON)
    common = scored.where(often).withColumn("score", log_probability("word")).toPandas()
    table = {w.encode(): v for w, *v in common[["word", "known", "base", "score"]].itertuples(index=False, name=None)}
    found = docs.select("doc_id", "held_out", _look_up(F.col("text"), table, spark).alias("sums")).select("doc_id", "held_out", "sums.*")
    found = cut(found.withColumn("row", F.monotonically_increasing_id()))
    rest = found.select("row", F.explode(F.split("rest", " ")).alias("word")).where("word <> ''")
    rare = scored.where(~often).withColumn("score", log_probability("word"))
    more = rest.join(rare, "word").groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "score")])
    end_base = math.log10((texts + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def total(column: str, part: str, end: float) -> Column:
        return F.col(column) + F.coalesce(F.col(f"more_{part}"), F.lit(0)) + F.lit(end)

    return found.join(more, "row", "left").select(
        "doc_id", "held_out", (F.col("n_tokens") + 1).alias("n_tokens"), total("n_known", "known", int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), total("base", "base", end_base).alias("base_score"),
        total("score", "score", model.end / LN10).alias("score"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, learned from the documents that are not held out."""
    return score_texts(documents(spark, data_dir))
