"""Byte-pair encoding by speculation, and decoding.

A word is first cut greedily into the longest tokens. The cut is what merging would
give exactly if every token is stable on its own and no pair of neighbours would have
been merged differently across their border; both are checked for all new words of a
batch at once on arrays. Only words that fail are merged step by step.

The vocabulary is a byte-level one in the JSON form of the public ``tokenizers`` library. NULL
texts count as empty and have no tokens. Special tokens written in a text are encoded as such.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import documents, whole_text

VOCABULARY = "byte_bpe_50k.json"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same words, faster, in texts of basic Latin letters only.
LATIN = re.compile(r"[\t\n\r\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\u02af]*")
LATIN_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\xc0-\u02af]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\s+(?!\S)|\s+")
NEVER = np.int64(2**31 - 1)
MAX_CACHED = 600_000
CHUNK = 4_000_000
MERGE_CELLS = 4_000_000
LONG_WORD = 1_000  # bytes from which a word is merged by a heap, since looking for its earliest merge takes longer


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols, vocabulary = _byte_symbols(), spec["model"]["vocab"]

        def raw(token: str) -> bytes:
            return bytes(symbols[c] for c in token)

        size = max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.bytes_of: list[bytes] = [b""] * size
        for token, i in vocabulary.items():
            self.bytes_of[i] = raw(token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> rank, merged id
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1, np.int64)  # of the merge that makes a token; bytes have none
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            i, j, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merges.setdefault((i, j), (rank, made))
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = i, j, rank
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = pairs.argsort()
        self.pairs, self.pair_ranks, self.size = pairs[order], np.array([r for r, _ in self.merges.values()], np.int64)[order], size

        self.ids = {self.bytes_of[i]: i for i in vocabulary.values()}
        made = np.flatnonzero(self.rank >= 0)
        whole = np.ones(size, bool)
        whole[made] = self.borders_hold(self.left[made], self.right[made], self.rank[made])
        for i in made[self.rank[made].argsort()]:  # parts come before the tokens made of them
            whole[i] &= whole[self.left[i]] and whole[self.right[i]]
        self.greedy = {b: i for b, i in self.ids.items() if whole[i]}
        # The lengths of the tokens that start with three given bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.greedy:
            if len(token) > 2:
                lengths.setdefault(token[:3], set()).add(len(token))
        self.lengths = {start: (*sorted(some, reverse=True), 2, 1) for start, some in lengths.items()}
        self.cache = {text: np.uint32(i).tobytes() for text, i in self.special.items()}

        self.made = np.zeros(len(spec["model"]["merges"]), np.int64)
        for rank, token in self.merges.values():
            self.made[rank] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.byte_ranks = self.ranks_of(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).reshape(256, 256)

    def borders_hold(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbours, whether merging leaves their border alone (up to merge ``before``).

        Going back in time from the finished pair, the token made later is the first to come apart.
        At every stage the two pieces at the border must not have had an earlier merge of their own.
        """
        a, b = a.copy(), b.copy()
        holds = np.ones(len(a), bool)
        until = np.full(len(a), NEVER) if before is None else before.copy()
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self.ranks_of(x, y)
            # Equal ranks cannot meet: a merge at the border comes before the pieces' next merge, leftmost first.
            broken = rank < until[open_]
            holds[open_[broken]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_x = rank_x >= rank_y
            until[open_] = np.where(undo_x, rank_x, rank_y + 1)
            a[open_] = np.where(undo_x & (rank_x >= 0), self.right[x], x)
            b[open_] = np.where(~undo_x, self.left[y], y)
            open_ = open_[~broken & (np.maximum(rank_x, rank_y) >= 0)]
        return holds

    def propose(self, word: bytes) -> list[int]:
        """The word cut greedily into its longest tokens."""
        if word in self.greedy:
            return [self.greedy[word]]
        known, lengths, out, at = self.greedy, self.lengths, [], 0
        while at < len(word):
            for length in lengths.get(word[at:at + 3], (2, 1)):
                part = word[at:at + length]
                if part in known:
                    out.append(known[part])
                    at += len(part)
                    break
        return out

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``NEVER``."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging of many words side by side: in each, the earliest merge first, leftmost first."""
        if not words:
            return []
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        grid = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        ids = self.byte_ids[grid]
        ranks = np.full((len(words), width), NEVER)
        ranks[:, :-1] = self.byte_ranks[grid[:, :-1], grid[:, 1:]]
        ranks[np.arange(width) >= lengths[:, None] - 1] = NEVER
        # Pieces form a linked list: the next and the previous piece of each place.
        after = np.broadcast_to(np.arange(1, width + 1), ids.shape).copy()
        before = np.broadcast_to(np.arange(-1, width - 1), ids.shape).copy()
        alive = np.arange(width) < lengths[:, None]
        row = np.arange(len(words))
        while len(row):
            at = ranks[row].argmin(axis=1)
            rank = ranks[row, at]
            row, at, rank = row[rank < NEVER], at[rank < NEVER], rank[rank < NEVER]
            gone = after[row, at]
            ids[row, at] = self.made[rank]
            alive[row, gone] = False
            ranks[row, gone] = NEVER
            follows = after[row, gone]
            after[row, at] = follows
            has = follows < lengths[row]
            before[row[has], follows[has]] = at[has]
            ranks[row, at] = NEVER
            ranks[row[has], at[has]] = self.ranks_of(ids[row[has], at[has]], ids[row[has], follows[has]])
            first = before[row, at]
            has = first >= 0
            ranks[row[has], first[has]] = self.ranks_of(ids[row[has], first[has]], ids[row[has], at[has]])
        return [i[a].tolist() for i, a in zip(ids, alive, strict=True)]

    def merge_long(self, word: bytes) -> list[int]:
        """Exact merging of one long word, with its possible merges in a heap."""
        codes = np.frombuffer(word, np.uint8)
        ids, size = self.byte_ids[codes].tolist(), len(word)
        ranks = self.byte_ranks[codes[:-1], codes[1:]]
        places = np.flatnonzero(ranks < NEVER)
        # Rank and place in one number: the earliest merge comes first, leftmost first.
        heap = np.sort((ranks[places] << 32) | places).tolist()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merges, pop, push = self.merges, heapq.heappop, heapq.heappush
        while heap:
            rank, at = divmod(pop(heap), 1 << 32)
            gone = after[at]
            # Either piece may have changed since the merge was noted.
            if ids[at] < 0 or gone >= size or merges.get((ids[at], ids[gone]), (-1, 0))[0] != rank:
                continue
            ids[at], ids[gone] = merges[ids[at], ids[gone]][1], -1
            after[at] = follows = after[gone]
            if follows < size:
                before[follows] = at
                if (ids[at], ids[follows]) in merges:
                    push(heap, (merges[ids[at], ids[follows]][0] << 32) | at)
            first = before[at]
            if first >= 0 and (ids[first], ids[at]) in merges:
                push(heap, (merges[ids[first], ids[at]][0] << 32) | first)
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word: proposed, checked all at once, and merged exactly where the check fails."""
        raws = [w.encode("utf-8", "replace") for w in words]
        ids = [self.propose(w) for w in raws]
        flat = np.fromiter(chain.from_iterable(ids), np.int64)
        word = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        inside = word[1:] == word[:-1]
        fails = np.unique(word[1:][inside][~self.borders_hold(flat[:-1][inside], flat[1:][inside])])
        sizes = np.array([len(raws[i]) for i in fails])
        for i in fails[sizes >= LONG_WORD]:
            ids[i] = self.merge_long(raws[i])
        # Words of like length go together, so that longer ones do not widen the rest.
        fails = fails[np.argsort(sizes, kind="stable")][:np.count_nonzero(sizes < LONG_WORD)]
        at = 0
        while at < len(fails):
            some = fails[at:at + max(1, min(4096, MERGE_CELLS // len(raws[fails[min(at + 4096, len(fails)) - 1]])))]
            for i, exact in zip(some, self.merge([raws[i] for i in some]), strict=True):
                ids[i] = exact
            at += len(some)
        return ids

    def _pieces(self, text: str) -> list[str]:
        """The words of a text, and special tokens as they are."""
        if not (self.special and any(s in text for s in self.special)):
            return (LATIN_WORDS if LATIN.fullmatch(text) else WORDS).findall(text)
        parts = self.split_special.split(text)
        return list(chain.from_iterable([p] if p in self.special else WORDS.findall(p) for p in parts))

    def encode_batch(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of whole texts, in order. Texts are taken together up to ``CHUNK`` characters."""
        pending, size = [], 0
        for text in texts:
            pending.append(self._pieces(text))
            size += len(text)
            if size >= CHUNK:
                yield from self._encode(pending)
                pending, size = [], 0
        yield from self._encode(pending)

    def _encode(self, pieces: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.cache) > MAX_CACHED:
            self.cache = {text: np.uint32(i).tobytes() for text, i in self.special.items()}
        new = [w for w in set().union(*pieces) if w not in self.cache]
        if new:
            self.cache.update(zip(new, (np.array(i, "<u4").tobytes() for i in self.encode_words(new)), strict=True))
        for words in pieces:
            yield np.frombuffer(b"".join(map(self.cache.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker process."""
    return Codec(path)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text column."""
    @F.pandas_udf("array<int>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([i.astype(np.int32) for i in codec(path or vocabulary_path()).encode_batch(texts)])

    return compute(whole_text(text))


def decode(ids: Column, path: str | None = None) -> Column:
    """The text of a column of token ids."""
    @F.pandas_udf("string")
    def compute(rows: pd.Series) -> pd.Series:
        return pd.Series([codec(path or vocabulary_path()).decode(np.asarray(r, np.int64)) for r in rows], dtype=object)

    return compute(ids)


def digests(text: Column, path: str | None = None) -> Column:
    """Token count, hash of the ids and hash of the text decoded from them, without moving the ids."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute(texts: pd.Series) -> pd.DataFrame:
        own = codec(path or vocabulary_path())
        rows = [(len(i), hashlib.sha256(i.tobytes()).hexdigest(), hashlib.sha256(own.decode(i).encode()).hexdigest())
                for i in own.encode_batch(texts)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return compute(whole_text(text))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return documents(spark, data_dir).select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")
