"""Finding benchmark passages in documents by SimHash fingerprints of item-sized windows.

Every benchmark item is represented by windows of its inner words: at the least
similarity asked for, only words at its edges can differ, or one word in each
forty, so some window of the item stands unchanged in a contaminated document.
More words can be missing where a document begins or ends within the item, so
further windows lie deeper inside it.
Documents are fingerprinted at every word for each window length in use.  An
index of fingerprint quarters finds all fingerprints within a Hamming distance;
the similarity of word shingles, weighted by how often each occurs, then decides.
Items too short for a shingle are found where all their words stand in a row.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erfwise.llm.documents import read_documents, shingle_hashes, word_hashes

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Fingerprints within this distance are all found: with at most 7 of 64 bits
#: changed, one of the four quarters has at most one changed bit.
RADIUS = 7
#: Words fingerprinted at once, to bound memory on very long texts.
CHUNK = 1 << 12
#: Benchmark items sent to the executors at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 20_000
MATCHES = "array<struct<item_id: bigint, similarity: double, start_word: int>>"

_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Punctuation of East Asian scripts; then, as a group, characters of scripts without spaces:
#: Thai, Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
_UNSPACED = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb"
                       "\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
                       "|([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")


def _plain(text: str | None) -> bytes:
    """Lower-case text with a space for punctuation and white space.

    Each character of a script without spaces becomes a word of its own.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return text.encode("utf-8", "replace").translate(_WORDS)


def fingerprints(words: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """64-bit SimHash of the word pairs in every window, for each window length."""
    if len(words) < 2 or not lengths:
        return
    pairs = shingle_hashes(words, 2)
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
    # only differences over a window count, so the sums may wrap around
    kind = np.uint8 if max(lengths) < 256 else np.uint32
    ones = np.zeros((len(bits) + 1, 64), kind)
    np.cumsum(bits, axis=0, dtype=kind, out=ones[1:])
    for length in lengths:
        n = length - 1
        if len(pairs) >= n:
            yield length, np.packbits((ones[n:] - ones[:-n] > n // 2).ravel()).view(np.uint64)


def _window_lengths(n: int) -> int:
    """The longest of a fixed ladder of window lengths that fits in ``n`` words."""
    length = SHINGLE
    while length * 8 // 5 <= n:
        length = length * 8 // 5
    return length


def _inner_windows(words: int, shingles: int, least: float) -> Iterator[tuple[int, int]]:
    """``(length, offset)`` of the windows that represent an item.

    Changed shingles count for the item and for the document, missing ones for the
    item alone, so more words can be missing at an edge than changed; fewer others
    can then differ.
    """
    for share, apart in (((1 - least) / (1 + least), 40), (1 - least, 90)):
        edge = int(shingles * share + 1e-9)
        parts = shingles // apart + 1
        room = (words - 2 * edge) // parts
        length = _window_lengths(room)
        for part in range(parts):
            yield length, edge + part * room + (room - length) // 2


@dataclass
class _Index:
    """Fingerprints of one window length, by the values of their quarters."""

    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    starts: np.ndarray
    members: list[np.ndarray]
    filled: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, int, int]]) -> _Index:
        prints = np.array([r[0] for r in rows], np.uint64)
        flips = np.array([0, *(1 << b for b in range(16))], np.uint16)
        starts, members = np.zeros((4, 65537), np.int64), []
        for quarter, values in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
            near = (values[:, None] ^ flips[None, :]).ravel()
            order = np.argsort(near, kind="stable")
            members.append(order // len(flips))
            starts[quarter, 1:] = np.cumsum(np.bincount(near, minlength=65536))
        return cls(prints, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]),
                   starts, members, starts[:, 1:] > starts[:, :-1])

    def near(self, prints: np.ndarray) -> set[tuple[int, int]]:
        """``(position, row)`` of all indexed fingerprints within the radius."""
        found: set[tuple[int, int]] = set()
        for quarter, values in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
            first = self.starts[quarter]
            at = np.flatnonzero(self.filled[quarter][values])
            near = values[at].astype(np.int64)
            each = first[near + 1] - first[near]
            where = np.repeat(at, each)
            step = np.arange(len(where)) - np.repeat(np.cumsum(each) - each, each)
            row = self.members[quarter][np.repeat(first[near], each) + step]
            close = np.bitwise_count(prints[where] ^ self.prints[row]) <= RADIUS
            found.update(zip(where[close].tolist(), row[close].tolist()))
        return found


class Benchmark:
    """Benchmark items ready to be searched for.

    Items without words match nothing.
    """

    def __init__(self, items: list[tuple[int | None, str | None]],
                 least: float = LEAST_SIMILARITY):
        self.least, self.items = least, []
        windows = defaultdict(list)
        #: Items too short for a shingle, by their number of words and the hash of all of them.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            words, _ = word_hashes(_plain(text))
            if not len(words):
                continue
            own = shingle_hashes(words, min(SHINGLE, len(words)))
            if len(words) < SHINGLE:
                self.short.setdefault(len(words), {}).setdefault(int(own[0]), []).append(len(self.items))
            else:
                for length, offset in sorted(set(_inner_windows(len(words), len(own), least))):
                    (_, prints), = fingerprints(words[offset:offset + length], [length])
                    windows[length].append((int(prints[0]), len(self.items), offset))
            self.items.append((item_id, len(words), Counter(own.tolist())))
        self.index = {length: _Index.build(rows) for length, rows in sorted(windows.items())}

    def matches(self, texts: Iterable[str | None]) -> list[list[tuple[int, float, int]]]:
        """For each whole text, ``(item_id, similarity, first word)`` of the items in it.

        Texts are searched end to end as one; an item counts only within one text.
        """
        data = [_plain(text) for text in texts]
        words, offsets = word_hashes(b" ".join(data))
        ends = np.searchsorted(offsets, np.cumsum([len(d) + 1 for d in data]))
        best: list[dict[int, tuple[float, int]]] = [{} for _ in data]
        # the item's first word may lie before the text that the window stands in
        near = {(item, row, int(np.searchsorted(ends, inside, side="right")))
                for item, row, inside in self._near(words)}
        for item, row, doc in sorted(near):
            begin = int(ends[doc - 1]) if doc else 0
            for first in (row - 1, row, row + 1):
                start = max(first, begin)
                similarity = self._similarity(item, words[start:min(first + self.items[item][1],
                                                                    int(ends[doc]))])
                if similarity >= self.least:
                    best[doc][item] = max(best[doc].get(item, (0.0, 0)), (similarity, begin - start))
        return [[(self.items[i][0], s, -start) for i, (s, start) in sorted(found.items())]
                for found in best]

    def _near(self, words: np.ndarray) -> set[tuple[int, int, int]]:
        """``(item, its first word, the window's middle word)`` wherever a window's
        fingerprint is near an item's, or a short item stands."""
        near: set[tuple[int, int, int]] = set()
        for size, items in self.short.items():
            runs = shingle_hashes(words, size)
            for place in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                near.update((item, place, place) for item in items[int(runs[place])])
        for at in range(0, len(words), CHUNK):
            part = words[at:at + CHUNK + max(self.index, default=0)]
            for length, prints in fingerprints(part, list(self.index)):
                index = self.index[length]
                near.update((int(index.item[row]), at + place - int(index.offset[row]),
                             at + place + length // 2)
                            for place, row in index.near(prints))
        return near

    def _similarity(self, item: int, words: np.ndarray) -> float:
        _, size, own = self.items[item]
        there = Counter(shingle_hashes(words, min(SHINGLE, size)).tolist())
        shared = (own & there).total()
        return shared / (own.total() + there.total() - shared)


def _groups(texts: pd.Series) -> Iterator[list[str | None]]:
    """Neighbouring texts, about a million characters at a time."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > 1 << 20:
            yield group
            group, size = [], 0
    yield group


def benchmark_matches(spark: SparkSession, benchmark: Benchmark, text: str | Column) -> Column:
    """Column with the benchmark items found in whole texts; empty for null texts."""
    shared = spark.sparkContext.broadcast(benchmark)

    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "similarity": s, "start_word": w} for i, s, w in found]
                          for group in _groups(texts) for found in shared.value.matches(group)],
                         dtype=object)

    return search(text)


def benchmark_parts(items: DataFrame) -> Iterator[Benchmark]:
    """The benchmark (``item_id, text``) in parts small enough to send to every executor."""
    parts = items.count() // ITEMS_AT_ONCE + 1
    for part in range(parts):
        rows = (items.select("item_id", "text")
                .where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
                .orderBy("item_id", "text").collect())
        yield Benchmark([tuple(r) for r in rows])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, similarity, start_word``.

    One row for each document and item found in it; clean documents have none.
    """
    docs = read_documents(spark, folder)
    out = None
    for benchmark in benchmark_parts(spark.read.parquet(f"{folder}/benchmark.parquet")):
        found = docs.select("doc_id", F.explode(benchmark_matches(spark, benchmark, "text")).alias("m"))
        found = found.select("doc_id", "m.item_id", "m.similarity", "m.start_word")
        out = found if out is None else out.unionByName(found)
    return out
