"""Secret scan with corpus-wide ownership frequency.

Three fixed patterns find passwords, access keys and long hexadecimal strings.
Beside them, any long token that mixes letters and digits is a candidate. The hashes of
all findings are counted over the whole corpus by distinct repository and owner:
a string that many owners or many repositories carry is a copied example, one that few have looks live.
Live-looking candidates are added to the findings of the patterns.

NULL texts count as empty and have no findings. A NULL owner or repository counts as
one owner or repository of its own. Repeated rows are scanned once each and do not
change the number of distinct owners. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut, documents, keyed, whole_text

KINDS = ["assign", "access", "hex", "token"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
MIN_BITS = 3.0  # entropy per character that a random-looking candidate has at least
MAX_OWNERS = 2  # owners that may share a string that still looks live
MAX_REPOSITORIES = 20  # repositories that may

_SPANS = "array<struct<kind:int, start:int, end:int, hash:string>>"


def _entropy(token: str) -> float:
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values())


def _fingerprint(value: str) -> str:
    """Findings are compared by hash, so that no secret is written anywhere."""
    return hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).hexdigest()


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Findings of one text as (kind, start, end, hash of the secret part), ordered by start."""
    found = []
    if "=" in text or ":" in text:  # an assignment needs one of them
        found += [(0, m.start(), m.end(), _fingerprint(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(1, m.start(), m.end(), _fingerprint(m[0])) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, m.start(), m.end(), _fingerprint(m[0])) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at, covered = 0, 0  # findings that start before the candidate's end, and how far they reach
    for m in CANDIDATE.finditer(text):
        value = m[0]
        while at < len(taken) and taken[at][0] < m.end():
            covered = max(covered, taken[at][1])
            at += 1
        if covered <= m.start() and any(c.isdigit() for c in value) and any(c.isalpha() for c in value) and _entropy(value) >= MIN_BITS:
            found.append((3, m.start(), m.end(), _fingerprint(value)))
    return sorted(found, key=lambda f: (f[1], f[0]))


def _findings(text: Column) -> Column:
    @F.pandas_udf(_SPANS)
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "hash"), f, strict=True)) for f in find_secrets(t)] for t in texts])

    return compute(text)


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every hash; ``found`` has hash, owner and repository."""
    places = found.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = MAX_OWNERS,
         max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` and ``found``.

    ``found`` holds (start, kind, end, live) ordered by start, with ``kind`` an index into
    ``KINDS``. ``live`` tells whether at most ``max_owners`` owners carry the string, in at most ``max_repositories``
    repositories together. Candidates that are not live are left out; findings of the fixed patterns stay either way.
    """
    text = whole_text(F.col("text"))
    rows = cut(docs.select(
        "doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
        F.md5(text).alias("text_key"), _findings(text).alias("f"), F.monotonically_increasing_id().alias("row")))
    single = rows.select("row", "owner", "repository", F.explode("f").alias("s")).select("row", "owner", "repository", "s.*")
    # Cut so that both sides of the join are dealt anew and a very common string can be split.
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    live = cut(ownership(single).select("hash", few.alias("live")))
    span = F.struct("start", "kind", "end", "live")
    kept = (single.join(live, "hash").where("live OR kind < 3").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found")))
    return rows.join(kept, "row", "left").select("doc_id", "text_key", F.coalesce("found", F.expr("cast(array() AS array<struct<start:int,kind:int,end:int,live:boolean>>)")).alias("found"))


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. A document counts as a repository, its source as the owner."""
    found = F.col("found")
    counts = [F.expr(f"CAST(size(filter(found, s -> s.kind = {k})) AS LONG) AS n_{name}") for k, name in enumerate(KINDS[:3])]
    return scan(documents(spark, data_dir)).select(
        "doc_id", *counts,
        F.sha2(_listed(F.filter(found, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(found).alias("spans"),
        F.size(F.filter(found, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def mask(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every finding replaced by ``[SECRET]``; other columns stay as they are."""
    found = scan(docs, owner, repository).where(F.size("found") > 0)
    per_text = found.groupBy("text_key").agg(F.first("found").alias("found"))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    clean = keyed(docs).join(cut(per_text), "text_key", "left").withColumn(
        "new_text", F.when(F.col("found").isNotNull(), masked("doc.text", "found")).otherwise(F.col("doc.text")))
    return clean.select(*[F.col("new_text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def _masked(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], "[SECRET]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])
