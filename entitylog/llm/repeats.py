"""Removes passages that already occurred: every byte in a 100-byte string that starts earlier in the corpus.

Strings are put in order digit by digit, the most significant digit first and never beyond
their 100 bytes; groups of equal strings are the repeats. Sorting one entry for
every byte would move many times the corpus, so the first digit of a string is not its first
bytes but its anchor: the 16-byte piece with the least hash in it. Equal strings have the same
anchor at the same place, and neighbouring strings mostly share theirs, so that one entry stands for some forty strings.

1. Entries are sorted by anchor, then by a hash of all bytes their strings cover. An anchor that occurs once is
   done. Where all covered bytes are equal, all strings of the later entries are repeats.
2. Entries that share an anchor but not all covered bytes are sorted once more with their bytes,
   and each of their strings is compared.

Both passes read sorted entries as a stream, so no group has to fit in memory; only the
second keeps the distinct strings of the anchor it is at.

Earlier means a smaller doc_id, or the same document and an earlier start. NULL texts are empty, a NULL
doc_id comes first. Repeated rows (same doc_id and text) are one document: neither repeats the other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import cut, documents, whole_text
from entitylog.llm.words import keys_between, mixed, window_keys

LENGTH = 100
ANCHOR = 16
REACH = LENGTH - ANCHOR + 1  # places an anchor can have in a string
CHUNK = 1 << 21
PLACE_BITS = np.uint64(24)  # of a position within a chunk
LEAST_ID = -(2**63)
# Documents with marks are also kept as a bit set of this fixed size, to pass over the rest.
FILTER_BITS = 1 << 24


def _chunks(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Texts joined up to ``CHUNK`` bytes; longer ones in pieces that overlap by a string less one byte.

    Gives the text and the offset in it that each piece starts with, and the bytes, a zero between pieces.
    """
    pieces, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), CHUNK):
            piece = text[at:at + CHUNK + LENGTH - 1]
            if pieces and size + len(piece) > 2 * CHUNK:
                yield [p[0] for p in pieces], [p[1] for p in pieces], [p[2] for p in pieces]
                pieces, size = [], 0
            pieces.append((i, at, piece))
            size += len(piece)
    if pieces:
        yield [p[0] for p in pieces], [p[1] for p in pieces], [p[2] for p in pieces]


def entries(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, anchor key, key of the covered bytes, anchor place, first string, last string) by chunk."""
    for owners, offsets, pieces in _chunks(texts):
        codes = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = np.cumsum([0, *map(len, pieces)])
        grams = mixed(window_keys(codes, ANCHOR))
        # The least hash, the first of equals: the place is in the low bits.
        least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < REACH:
            least = np.minimum(least[:width - REACH], least[REACH - width:])
        place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        piece = np.repeat(np.arange(len(pieces)), np.diff(bounds))[:len(place)]
        inside = np.arange(len(place)) + LENGTH <= bounds[piece + 1]
        changes = np.ones(len(place), bool)
        changes[1:] = (place[1:] != place[:-1]) | (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(changes)
        last = np.append(first[1:], len(place)) - 1
        first, last = first[inside[first]], last[inside[first]]
        anchor, of = place[first], piece[first]
        covered = keys_between(codes, first, last + LENGTH) ^ mixed(((anchor - first) * 1000 + last - first).astype(np.uint64))
        back = np.array(offsets)[of] - bounds[of]
        yield np.array(owners)[of], grams[anchor], covered, anchor + back, first + back, last + back


def _entry_table(docs: DataFrame) -> DataFrame:
    """One row per entry. ``place`` packs the anchor's place, the strings before and after it, and a tag of the text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            tags = np.array([zlib.crc32(t) & 0xFFFF for t in texts], np.int64)
            ids = batch.column("id").to_numpy()
            for of, anchor, covered, place, first, last in entries(texts):
                packed = place << 32 | (place - first) << 24 | (last - first) << 16 | tags[of]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor.view(np.int64), covered.view(np.int64), ids[of], packed)],
                                                 names=["anchor", "covered", "id", "place"])

    return docs.mapInArrow(compute, "anchor long, covered long, id long, place long")


def _strings(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of the first string of packed entries and end of the last."""
    start = (place >> 32) - (place >> 24 & 0xFF)
    return start, start + (place >> 16 & 0xFF) + LENGTH


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over sorted entries: those that repeat an earlier one whole, and those to compare string by string."""
    held = None  # the last entry that opened a group of equal bytes: columns, and whether it opened its anchor
    for batch in filter(lambda b: b.num_rows, batches):
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate([[h], c]) for h, c in zip(held[0], columns, strict=True)]
        anchor, covered, ids, place = columns
        new_anchor = np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new = new_anchor.copy()
        new[1:] |= covered[1:] != covered[:-1]
        if held is not None:
            new_anchor[0] = held[1]
        opened = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        repeats = ~new & ((ids != ids[opened]) | (place != place[opened]))
        openers = np.flatnonzero(new)
        # Another group follows under the same anchor, or one came before.
        shared = ~new_anchor[openers]
        shared[:-1] |= ~new_anchor[openers[1:]]
        last = openers[-1]
        held = [c[last] for c in columns], new_anchor[last]
        # The last opener waits for the next batch.
        out = np.concatenate([np.flatnonzero(repeats), openers[:-1][shared[:-1]]])
        whole = np.arange(len(out)) < repeats.sum()
        yield pa.RecordBatch.from_arrays([pa.array(anchor[out]), pa.array(ids[out]), pa.array(place[out]), pa.array(whole)], names=["anchor", "id", "place", "whole"])
        # Rows of a group that goes on are compared with its opener, so only that is carried over.
    if held is not None and not held[1]:
        yield pa.RecordBatch.from_arrays([pa.array([held[0][0]]), pa.array([held[0][2]]), pa.array([held[0][3]]), pa.array([False])], names=["anchor", "id", "place", "whole"])


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over entries sorted by anchor and place, with their bytes: the runs of strings that occurred earlier."""
    open_anchor, seen, before = None, np.empty(0, np.uint64), None
    for batch in filter(lambda b: b.num_rows, batches):
        anchor, ids, place = (batch.column(c).to_numpy() for c in ("anchor", "id", "place"))
        texts = batch.column("bytes").to_pylist()
        codes = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        count = np.diff(bounds) - LENGTH + 1
        row = np.repeat(np.arange(len(texts)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = bounds[row] + nth
        offset = (place >> 24 & 0xFF)[row] - nth
        keys = mixed(keys_between(codes, start, start + LENGTH) ^ mixed(anchor.view(np.uint64)[row] + offset.astype(np.uint64)))
        # Repeated rows give the same entry again.
        again = np.zeros(len(texts), bool)
        again[1:] = (anchor[1:] == anchor[:-1]) & (ids[1:] == ids[:-1]) & (place[1:] == place[:-1])
        again[0] = before == (anchor[0], ids[0], place[0])
        before = anchor[-1], ids[-1], place[-1]
        live = ~again[row]
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        known = live & (first[inverse] != np.arange(len(keys)))
        if open_anchor == anchor[0]:
            known |= live & (anchor[row] == open_anchor) & np.isin(keys, seen)
        else:
            seen = np.empty(0, np.uint64)
        mine = np.unique(keys[anchor[row] == anchor[-1]])
        seen = np.union1d(seen, mine) if open_anchor == anchor[-1] else mine
        open_anchor = anchor[-1]
        edge = np.ones(len(known), bool)
        edge[1:] = (known[1:] != known[:-1]) | (row[1:] != row[:-1])
        begins = np.flatnonzero(edge)
        ends = np.append(begins[1:], len(known))
        begins, ends = begins[known[begins]], ends[known[begins]]
        of = row[begins]
        # A run as an entry of its own: its first string, and how many follow.
        origin = (place[of] >> 32) - (place[of] >> 24 & 0xFF) + nth[begins]
        packed = origin << 32 | (ends - begins - 1) << 16 | place[of] & 0xFFFF
        yield pa.RecordBatch.from_arrays([pa.array(ids[of]), pa.array(packed)], names=["id", "place"])


def _marked(docs: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents joined with their ``marks`` (id, marks), and the documents that surely have none.

    A bit set of fixed size tells most documents without marks apart before anything is
    moved; a document that passes it by chance only takes the longer way.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = marks.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(id), {FILTER_BITS}) % 64 AS INT))")).alias("bits"))
    tested = docs.withColumn("word", F.shiftright(place, 6)).join(F.broadcast(bits), "word", "left")
    tested = tested.withColumn("maybe", F.coalesce(F.expr(f"shiftright(bits, CAST(pmod(xxhash64(id), {FILTER_BITS}) % 64 AS INT)) & 1") == 1, F.lit(False))).drop("word", "bits")
    return tested.where("maybe").drop("maybe").join(marks, "id", "left"), tested.where("NOT maybe").drop("maybe")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(id, marks): the packed entries of each document whose strings all occurred earlier; ``docs`` has id and text."""
    order = ["anchor", "covered", "id", "place"]
    found = cut(_entry_table(docs).repartition("anchor").sortWithinPartitions(*order).mapInArrow(_first_pass, "anchor long, id long, place long, whole boolean"))
    open_ = found.where("NOT whole").groupBy("id").agg(F.collect_set(F.struct("anchor", "place")).alias("marks"))

    def with_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text, marks in zip(batch["id"], batch["text"], batch["marks"], strict=True):
                data = text.encode("utf-8", "replace")
                tag = zlib.crc32(data) & 0xFFFF
                for mark in marks if marks is not None else ():
                    if mark["place"] & 0xFFFF == tag:
                        start, end = _strings(mark["place"])
                        rows.append((mark["anchor"], i, mark["place"], data[start:end]))
            yield pd.DataFrame(rows, columns=["anchor", "id", "place", "bytes"])

    compared = _marked(docs, cut(open_))[0].mapInPandas(with_bytes, "anchor long, id long, place long, bytes binary")
    runs = compared.repartition("anchor").sortWithinPartitions("anchor", "id", "place").mapInArrow(_second_pass, "id long, place long")
    return cut(found.where("whole").select("id", "place").union(runs).groupBy("id").agg(F.collect_list("place").alias("marks")))


def _kept(text: str, marks: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the number of removed runs."""
    data = text.encode("utf-8", "replace")
    if marks is None or not len(marks):
        return data, 0, 0
    places = np.asarray(marks, np.int64)
    starts, ends = _strings(places[places & 0xFFFF == zlib.crc32(data) & 0xFFFF])
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    gone = np.cumsum(depth)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def kept_bytes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the hash of the bytes that are left."""
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID)).alias("id"), whole_text(F.col("text")).alias("text"))
    some, none = _marked(rows, repeated_strings(rows.select("id", "text")))

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def summary(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        kept = [_kept(t, m) for t, m in zip(texts, marks, strict=True)]
        return pd.DataFrame([(n, runs, hashlib.sha256(left).hexdigest()) for left, n, runs in kept], columns=["n_removed", "n_spans", "kept_sha256"])

    size = F.octet_length("text").cast("long").alias("n_bytes")
    zero: Column = F.lit(0).cast("long")
    return some.select("doc_id", size, summary("text", "marks").alias("s")).select("doc_id", "n_bytes", "s.*").union(
        none.select("doc_id", size, zero, zero, F.sha2("text", 256)))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred earlier."""
    return kept_bytes(documents(spark, data_dir))
