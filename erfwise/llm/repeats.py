"""Removing long repeated strings by prefix doubling on a sparse set of positions.

A string of 400 bytes that also starts anywhere else is to go.  Ranking every
byte position of a corpus in each round would sort the corpus many times over, so
neighbouring positions are ranked together.  Positions form a range if their
400-byte strings share the same rarest part (the least hash of a shorter string
inside), which equal strings choose alike.  Each round ranks ranges by the string
all their positions have in common.  Ranges whose rank is unique hold no repeat.
If the string a range spans is repeated as a whole, all its positions are.  The
rest are cut into smaller ranges, whose common strings are longer, until the
strings compared are the full 400 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from erfwise.llm.documents import mixed, read_documents, running_sums, same_row
from erfwise.session import stored

#: Bytes of a repeated string.
LENGTH = 400
#: Bytes of the part that neighbouring positions share.
SHARED = 160
#: Positions ranked together after the first round, in turn.
RANGE_SIZES = (16, 1)
#: Positions of a text handled at once, to bound memory on very long texts.
CHUNK = 1 << 16

_PLACE = np.uint64(2 * CHUNK - 1)
_RANGES = "doc_id long, key int, at int, first int, last int, near long, whole long"


def _least_in_window(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values."""
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:len(x)] = x
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(x) - width + 1], ahead[width - 1:len(x)])


def position_ranges(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays ``anchor, first, last, near, whole``: the ranges of a text's positions.

    ``anchor`` is where the shared part starts, ``near`` its hash, and ``whole`` the
    hash of all that the strings starting from ``first`` to ``last`` cover.
    """
    for at in range(0, len(text) - LENGTH + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + LENGTH - 1, len(text) - at), at)
        sums, shifts = running_sums(part)
        parts = mixed((sums[SHARED:] - sums[:-SHARED]) * shifts[:len(part) - SHARED + 1])
        placed = parts & ~_PLACE | np.arange(len(parts), dtype=np.uint64)
        anchor = (_least_in_window(placed, LENGTH - SHARED + 1) & _PLACE).astype(np.int64)
        edges = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        first, last = np.append(0, edges), np.append(edges - 1, len(anchor) - 1)
        anchor = anchor[first]
        whole = mixed((sums[last + LENGTH] - sums[first]) * shifts[first]
                      + (anchor - first).astype(np.uint64))
        yield anchor + at, first + at, last + at, parts[anchor], whole


def _table(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)],
                                      schema=schema)


_RANGE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("key", pa.int32()), ("at", pa.int32()),
                           ("first", pa.int32()), ("last", pa.int32()), ("near", pa.int64()),
                           ("whole", pa.int64())])


def _first_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "key", "data"))):
            for anchor, first, last, near, whole in position_ranges(text):
                n = len(first)
                yield _table([[doc_id] * n, [key] * n, anchor, first, last, near.view(np.int64),
                              whole.view(np.int64)], _RANGE_SCHEMA)


def _signed(data: bytes, seed: int) -> int:
    x = xxh3_64_intdigest(data, seed)
    return x - (1 << 64) if x >> 63 else x


def _cut_ranges(size: int):
    """Function that cuts open ranges into ranges of ``size`` positions and ranks them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                at, text, base = row["at"], row["data"], row["base"]
                for piece in row["open"]:
                    # cut at the same distances from the anchor in every text
                    low = at - (at - piece["first"] + size - 1) // size * size
                    for begin in range(low, piece["last"] + 1, size):
                        first, last = max(begin, piece["first"]), min(begin + size - 1, piece["last"])
                        common = text[begin + size - 1 - base:begin + LENGTH - base]
                        whole = text[first - base:last + LENGTH - base]
                        rows.append((row["doc_id"], row["key"], at, first, last,
                                     _signed(common, at - begin), _signed(whole, 1 + at - first)))
            yield _table(list(zip(*rows)) or [[]] * 7, _RANGE_SCHEMA)

    return cut


def _ranked(ranges: DataFrame) -> DataFrame:
    """Ranges whose common string is repeated.

    ``repeated`` tells if the whole string is, too; ``open`` if the range is to be
    cut further.  That holds for ranges with a string of their own, and for one of
    each repeated string beside them, with which they may yet have a part in common.

    One rank may hold a large part of all ranges.  Summaries of ranks are stored before
    they are joined, so that Spark can split the ranges of such a rank over several tasks.
    """
    ranks = stored(ranges.groupBy(F.col("near").alias("rank"))
                   .agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                   .where("n > 1").select("rank", (F.col("low") == F.col("high")).alias("equal")), "shared-ranks")
    columns = ("doc_id", "key", "at", "first", "last")
    live = stored(ranges.join(ranks, F.col("near") == F.col("rank")).select(*columns, "near", "whole", "equal"),
                  "shared-ranges")
    place = F.struct("doc_id", "key", "first")
    others = live.where("not equal")
    wholes = stored(others.groupBy(F.col("near").alias("of"), F.col("whole").alias("string"))
                    .agg(F.count("*").alias("copies"), F.min(place).alias("kept")).where("copies > 1"), "strings")
    settled = others.join(wholes, (F.col("near") == F.col("of")) & (F.col("whole") == F.col("string")), "left")
    return (live.where("equal").select(*columns, F.lit(True).alias("repeated"), F.lit(False).alias("open"))
            .unionByName(settled.select(*columns, F.col("copies").isNotNull().alias("repeated"),
                                        (F.col("copies").isNull() | F.col("kept").eqNullSafe(place)).alias("open"))))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each open range, so that later rounds need no whole texts."""
    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.int32()), ("at", pa.int32()),
                        ("base", pa.int32()), ("last", pa.int32()), ("data", pa.binary())])
    for batch in batches:
        for doc_id, key, text, ranges in zip(*(batch[c].to_pylist()
                                               for c in ("doc_id", "key", "data", "open"))):
            ends: dict[int, tuple[int, int]] = {}
            for r in ranges:
                low, high = ends.get(r["at"], (r["first"], r["last"]))
                ends[r["at"]] = min(low, r["first"]), max(high, r["last"])
            rows = [(doc_id, key, at, max(first - max(RANGE_SIZES), 0), last)
                    for at, (first, last) in ends.items()]
            yield _table([*zip(*rows), [text[r[3]:r[4] + LENGTH + max(RANGE_SIZES)] for r in rows]],
                         schema)


def repeated_positions(docs: DataFrame) -> DataFrame:
    """``doc_id, key, first, last``: ranges of positions at which a repeated string starts.

    ``docs`` holds ``doc_id, key, data``, where ``key`` tells apart texts that share an id.
    """
    found = stored(_ranked(stored(docs.mapInArrow(_first_ranges, _RANGES), "ranges")), "ranks")
    piece = F.struct("at", "first", "last")
    unsettled = (found.where("open").groupBy(F.col("doc_id").alias("of"), F.col("key").alias("k"))
                 .agg(F.collect_list(piece).alias("open")))
    texts = docs.join(unsettled, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("k")))
    contexts = stored(texts.select("doc_id", "key", "data", "open").mapInArrow(
        _contexts, "doc_id long, key int, at int, base int, last int, data binary"), "contexts")
    out = found.where("repeated")
    for size in RANGE_SIZES:
        # the parts of a text that one anchor serves lie within its context
        pieces = (found.where("open")
                  .groupBy(F.col("doc_id").alias("of"), F.col("key").alias("k"), F.col("at").alias("a"))
                  .agg(F.collect_list(F.struct("first", "last")).alias("open")))
        ranges = (contexts.join(pieces, F.col("doc_id").eqNullSafe(F.col("of"))
                                & (F.col("key") == F.col("k")) & (F.col("at") == F.col("a")))
                  .select("doc_id", "key", "at", "base", "data", "open")
                  .mapInArrow(_cut_ranges(size), _RANGES))
        found = stored(_ranked(stored(ranges, "ranges")), "ranks")
        out = out.unionByName(found.where("repeated"))
    return out.select("doc_id", "key", "first", "last")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and cut out what the repeated strings cover."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
    for batch in batches:
        rows = []
        for doc_id, text, starts in zip(*(batch[c].to_pylist() for c in ("doc_id", "data", "starts"))):
            kept, at, removed, spans = hashlib.sha256(), 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
                if first > at or not spans:
                    kept.update(memoryview(text)[at:first])
                    spans += 1
                    at = first
                removed += max(last + LENGTH - at, 0)
                at = max(at, last + LENGTH)
            kept.update(memoryview(text)[at:])
            rows.append((doc_id, len(text), removed, spans, kept.hexdigest()))
        yield _table(list(zip(*rows)) or [[]] * 5, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row per input
    row.  Texts count as UTF-8 bytes, null as empty; texts shorter than 400 bytes
    keep everything.  A row given twice repeats itself.
    """
    docs = read_documents(spark, folder).select(
        "doc_id", F.hash("text").alias("key"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    starts = (repeated_positions(docs).groupBy("doc_id", "key")
              .agg(F.collect_list(F.struct("first", "last")).alias("starts")))
    return (docs.join(starts, same_row(docs, starts, ("doc_id", "key")), "left")
            .select(docs.doc_id, docs.data, "starts")
            .mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                  "kept_sha256 string"))
