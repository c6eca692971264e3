"""N-gram Jaccard join: which documents share most of their five-word runs.

MinHash values are grouped in bands; documents that agree on a whole band meet in a bucket.
The number of bands and of rows per band follow from the similarity and the recall
asked for. Pairs in a bucket are then verified on their full sets of n-grams.

Equal texts are joined once, as one. A large bucket is cut into blocks and every pair of blocks
is compared by one task, which returns one row per text: how many texts it links
to, and the least text it is connected with. So no task holds a whole group and
no list of all pairs is ever written, yet every link counts.

Words are runs of non-space characters in lower case. Texts with fewer than five words have one n-gram,
the whole text. NULL texts count as empty; equal texts are copies, empty ones too.
Repeated rows are copies of each other. Only the named columns are read.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.components import components
from entitylog.llm.frames import cut, documents, keyed, whole_text
from entitylog.llm.words import mixed, window_keys, word_keys

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.995
MAX_HASHES = 128
# A task compares two blocks of at most about this many n-grams each.
BLOCK = 400_000
BLOCK_TEXTS = 1_000


def plan_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective plan of at most ``most`` hashes that finds a pair with probability ``recall``."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most:
            best = (bands, rows)
    return best


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """The sorted set of a text's n-gram keys."""
    keys = word_keys(text.lower().encode("utf-8", "replace"))
    return np.unique(mixed(window_keys(keys, min(words, len(keys))))) if len(keys) else keys


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band."""
    if not len(grams):
        return np.empty(0, np.int64)
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))
    least = np.full(len(seeds), np.uint64(2**64 - 1))
    for at in range(0, len(grams), 8192):
        least = np.minimum(least, ((grams[at:at + 8192, None] ^ seeds) * (seeds | np.uint64(1))).min(axis=0))
    grid, out = mixed(least).reshape(bands, rows), np.arange(bands, dtype=np.uint64)
    for j in range(rows):
        out = mixed(out ^ grid[:, j])
    return out.view(np.int64)


def _sketch(text: Column, bands: int, rows: int) -> Column:
    @F.pandas_udf("n int, bands array<long>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        sets = [ngrams(t) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "bands": [band_keys(s, bands, rows) for s in sets]})

    return compute(text)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares."""
    size = len(sets)
    if size == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], np.float32)
    owner = np.repeat(np.arange(size), [len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0):]
    owner, column = owner[order], column[order]
    out = np.zeros((size, size), np.float32)
    for at in range(0, int(shared.sum()), 8192):
        low, high = np.searchsorted(column, [at, at + 8192])
        part = np.zeros((size, 8192), np.float32)
        part[owner[low:high], column[low:high] - at] = 1
        out += part @ part.T
    return out


def link_texts(sets: list[np.ndarray], bands: np.ndarray, band: int, side: np.ndarray, similarity: float) -> np.ndarray:
    """The links of a bucket's texts as a matrix of booleans.

    ``side`` holds 0 and 1 for texts of two different blocks, of which only pairs across count, or 2 within one
    block. A pair that already met in an earlier band is left to that band.
    """
    common = _common(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    linked &= (side[:, None] != side) | (side[:, None] == 2)
    a, b = np.nonzero(np.triu(linked))
    for at in range(0, len(a), 1 << 18):
        x, y = a[at:at + (1 << 18)], b[at:at + (1 << 18)]
        met = (bands[x, :band] == bands[y, :band]).any(axis=1)
        linked[x[met], y[met]] = linked[y[met], x[met]] = False
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The least member of every text's connected group."""
    a, b = np.nonzero(linked)
    root = np.arange(len(linked))
    while len(a):
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """The documents (doc_id, text_key) and one row per distinct text.

    A text has ``text_key``, ``class_id`` (the least doc_id of all it is connected with),
    ``is_first`` (true for one text of each class) and ``links`` (other documents that are similar or equal).
    """
    n_bands, n_rows = plan_bands(similarity, recall)
    text = whole_text(F.col("text"))
    rows = docs.select("doc_id", F.md5(text).alias("text_key"), text.alias("text"))
    sketched = cut(rows.select("doc_id", "text_key", _sketch(F.col("text"), n_bands, n_rows).alias("s"), F.monotonically_increasing_id().alias("row")))
    texts = cut(sketched.groupBy("text_key").agg(
        F.min("row").alias("id"), F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.first("s").alias("s")
    ).select("text_key", "id", "copies", "first_doc", "s.*"))

    met = texts.select("id", "n", F.posexplode("bands").alias("band", "key"))
    buckets = met.groupBy("band", "key").agg(
        F.count("*").alias("members"), F.sum("n").alias("grams"), F.min("id").alias("least"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")).where("members > 1")
    # Several bands may bring the same texts together: the first of them is enough.
    buckets = buckets.groupBy("members", "least", "who").agg(F.min(F.struct("band", "key", "grams")).alias("b")).select("members", "b.*")
    blocks = F.greatest(F.ceil(F.col("grams") / BLOCK), F.ceil(F.col("members") / BLOCK_TEXTS)).cast("int")
    places = met.drop("n").join(cut(buckets.select("band", "key", blocks.alias("blocks"))), ["band", "key"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tasks = places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.expr("CASE WHEN block = other THEN 2 WHEN block < other THEN 0 ELSE 1 END AS side"))
    tasks = cut(tasks)

    wanted = cut(texts.join(tasks.select("id").distinct(), "id", "left_semi").select("text_key", "first_doc", "id", "copies", "bands"))
    # Only the first of all copies brings the text, so copies are spread by doc_id and never meet in one task.
    bodies = rows.alias("r").join(wanted.alias("w"), F.expr("r.text_key = w.text_key AND r.doc_id <=> w.first_doc")).select(
        "id", "text", "copies", "bands").dropDuplicates(["id"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        linked = link_texts([ngrams(t) for t in group["text"]], np.stack(group["bands"]), int(group["band"][0]), group["side"].to_numpy(), similarity)
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": linked @ group["copies"].to_numpy(), "root": ids[_roots(linked)]})[linked.any(axis=1)]

    found = cut(tasks.join(bodies, "id").groupBy("band", "key", "i", "j").applyInPandas(compare, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = texts.select("text_key", "id", "copies", "first_doc").join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left").select(
        "text_key", "first_doc", F.coalesce("root", "id").alias("root"), (F.coalesce("root", "id") == F.col("id")).alias("is_first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    classes = linked.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    return sketched.select("doc_id", "text_key"), cut(linked.join(classes, "root").select("text_key", "class_id", "is_first", "links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    docs, texts = join_similar(documents(spark, data_dir))
    return docs.join(texts, "text_key").select("doc_id", "class_id", F.col("links").alias("n_links"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class of near copies."""
    firsts = join_similar(docs)[1].where("is_first").select("text_key")
    # Equal texts are reduced to the row with the least doc_id before anything is moved.
    single = keyed(docs).groupBy("text_key").agg(F.min_by("doc", F.struct("doc.doc_id")).alias("doc"))
    return single.join(firsts, "text_key", "left_semi").select("doc.*")
