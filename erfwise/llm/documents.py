"""Reading text corpora, and the small text conventions the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in ``folder``: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def same_row(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    """Join condition on ``columns`` in which nulls equal each other."""
    out = F.lit(True)
    for name in columns:
        out = out & left[name].eqNullSafe(right[name])
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes hashed at once.
_BLOCK = 1 << 20
_rng = np.random.default_rng(20230617)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_table(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, _BLOCK + 1)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def running_sums(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial over bytes, and what shifts a difference to position 0.

    ``(sums[end] - sums[start]) * shifts[start]`` depends on the bytes between alone.
    """
    power, inverse = _power_table(len(part) + 1)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[part] * power[:len(part)], out=sums[1:])
    return sums, inverse


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes and byte offsets of the words of ``data``, which spaces separate.

    A word's hash is its part of a running polynomial sum, shifted to the word's
    start, so whole texts are hashed without a loop over words.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + _BLOCK
        if end < len(data):
            end = data.rfind(b" ", at, end) + 1 or data.find(b" ", end) + 1 or len(data)
        part = np.frombuffer(data, np.uint8, min(end, len(data)) - at, at)
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = part != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums, inverse = running_sums(part)
        hashes.append(mixed((sums[last] - sums[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; none if there are fewer words."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size if len(out) else 0):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i:i + len(out)]
    return mixed(out)
