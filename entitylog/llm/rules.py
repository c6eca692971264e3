"""Quality rules whose cutoffs keep a promise: few good documents are rejected by mistake.

The rules compare simple measures of a text (symbols per character, repeated words,
duplicate lines and so on) with cutoffs. Half of the documents labelled good propose
cutoffs, from none to strict; the other half tests them. For each stratum (language)
an exact binomial test decides how strict the rules may be: a level is accepted
only if false rejections above ``risk`` would be this rare with probability below
``error / strata``, which corrects for testing every stratum. Levels are tested in fixed
order, the safest first, up to the first failure, so no further correction is needed.
The test needs independent documents, so copies of one text count once, as bad if any copy is labelled so.

A stratum with too few labels for any promise rejects by the base rule alone. NULL
texts count as empty, NULL strata form a stratum of their own.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut, documents, whole_text
from entitylog.llm.words import SPACES, SYMBOLS, byte_counts, duplicate_lines, repeated_words
from entitylog.sources.tables import read_table

RISK, ERROR = 0.02, 0.05
MAX_BROADCAST_STRATA = 100_000  # chosen levels are sent to all tasks up to so many strata
# Shares of good documents that one rule's cutoff may reject, by level.
LEVELS = [0.0, 0.0002, 0.0005, 0.001, 0.002, 0.004, 0.007]
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate lines": "n_dup_lines / greatest(n_words, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamation marks": "n_marks / greatest(n_words, 1)",
    "word length": "word_chars / greatest(n_words, 1)",
}
BASE_FAILED = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long"


def text_counts(text: str) -> tuple[int, ...]:
    """Words, characters in words, symbols, duplicate lines, repeated words, ASCII capitals, exclamation marks."""
    data = text.encode("utf-8", "replace")
    counts, words = byte_counts(data), data.split()
    return (
        len(words),
        len(text) - int(counts[SPACES].sum()),
        int(counts[SYMBOLS].sum()),
        duplicate_lines(text),
        repeated_words(words),
        int(counts[65:91].sum()),
        int(counts[33]),
    )


def _counted(text: Column) -> Column:
    @F.pandas_udf(_COUNTS)
    def compute(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in _COUNTS.split(", ")]
        return pd.DataFrame([text_counts(t) for t in texts], columns=names)

    return compute(text)


def is_safe(rejected: int, good: int, risk: float, error: float) -> bool:
    """Exact test: with a true rejection rate of ``risk``, so few rejections are rarer than ``error``."""
    if not good:
        return False
    log_p, log_q = math.log(risk), math.log1p(-risk)
    terms = (math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * log_p + (good - k) * log_q
             for k in range(rejected + 1))
    return sum(map(math.exp, terms)) <= error


def _first_level(cutoffs: list[list[float]]) -> Column:
    """The safest level at which some rule rejects a document; past the last one if none does."""
    hits = [F.greatest(*[(F.expr(value) > limit).cast("int") for value, limit in zip(MEASURES.values(), limits, strict=True)]) == 1
            for limits in cutoffs]
    return F.coalesce(*[F.when(hit, F.lit(i)) for i, hit in enumerate(hits)], F.lit(len(LEVELS)))


def choose_levels(good_at: list[int], bad_at: list[int], risk: float, error: float) -> int:
    """How many levels to enforce, given the documents of each label first rejected at each level.

    Levels are tested in order up to the first failure. All that pass keep the promise,
    so of these the one that best separates bad documents from good ones is taken.
    """
    good, bad = max(sum(good_at), 1), max(sum(bad_at), 1)
    rejected, caught, best, chosen = 0, 0, 0.0, 0
    for level in range(len(LEVELS)):
        rejected, caught = rejected + good_at[level], caught + bad_at[level]
        if not is_safe(rejected, sum(good_at), risk, error):
            break
        if caught / bad - rejected / good > best:
            best, chosen = caught / bad - rejected / good, level + 1
    return chosen


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``."""
    counted = cut(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), F.md5(whole_text(F.col("text"))).alias("text_key"),
                              _counted(whole_text(F.col("text"))).alias("c")).select("doc_id", "stratum", "text_key", "c.*"))
    failed = F.expr(BASE_FAILED)
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    measures = [field.split()[0] for field in _COUNTS.split(", ")]
    labelled = counted.where(~failed).join(known, "doc_id").groupBy("text_key", "stratum").agg(
        F.min("quality").alias("quality"), *[F.min(name).alias(name) for name in measures])
    good = F.col("quality") == 1
    proposes = good & (F.crc32("text_key") % 2 == 0)

    # One row for the whole corpus: the cutoffs that reject each share of the proposing half.
    shares = [1 - level for level in LEVELS]
    row = labelled.where(proposes).agg(*[F.percentile_approx(F.expr(value), shares, 100_000) for value in MEASURES.values()]).first()
    cutoffs = [[q[i] if q else math.inf for q in row] for i in range(len(LEVELS))]
    level = _first_level(cutoffs)

    places = range(len(LEVELS) + 1)
    firsts = labelled.where(~proposes).groupBy("stratum").agg(
        F.array(*[F.count_if(good & (level == i)) for i in places]).alias("good_at"),
        F.array(*[F.count_if(~good & (level == i)) for i in places]).alias("bad_at"))
    strata = max(firsts.count(), 1)

    @F.pandas_udf("int")
    def chosen(good_at: pd.Series, bad_at: pd.Series) -> pd.Series:
        return pd.Series([choose_levels(list(map(int, g)), list(map(int, b)), risk, error / strata) for g, b in zip(good_at, bad_at, strict=True)])

    allowed = firsts.select(F.col("stratum").alias("of"), chosen("good_at", "bad_at").alias("levels"))
    if strata <= MAX_BROADCAST_STRATA:  # so a frequent stratum does not end up in one task
        allowed = F.broadcast(allowed)
    judged = counted.join(allowed, F.col("stratum").eqNullSafe(F.col("of")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (level >= F.coalesce("levels", F.lit(0)))).alias("kept"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the base rules and the calibrated ones."""
    return judge(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
