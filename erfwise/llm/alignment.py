"""Which tokens of one tokenizer stand for the same bytes as those of another.

A text's tokens and its bytes form an incidence matrix: a row for each token, with its
bytes as columns.  The rows of one tokenizer's matrix times the transposed matrix of the
other give the pairs of tokens that overlap.  Where tokens of both end at the same byte
the text is cut into groups; the same product of the matrices of tokens and groups gives
the pairs that share a group.

The texts of a batch lie one behind the other on a single axis of bytes, so a batch
takes one product.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erfwise.llm.documents import read_documents
from erfwise.llm.tokenizers import TokenizerFile, encoder, read_tokenizer
from erfwise.session import stored

#: Characters aligned at once, unless a single text is longer.
CHARACTERS_AT_ONCE = 1 << 20
#: Pairs of ids, counted once a document, that are looked up at once.
PAIRS_AT_ONCE = 1 << 21


class Incidence:
    """A sparse matrix of ones by rows: row ``i`` has the columns ``column[start[i]:start[i + 1]]``."""

    def __init__(self, start: np.ndarray, column: np.ndarray, width: int):
        self.start, self.column, self.width = start, column, width

    @classmethod
    def of_lengths(cls, lengths: np.ndarray) -> Incidence:
        """Each row has as many columns as its length says, and begins where the last one ends."""
        start = np.concatenate([[0], np.cumsum(lengths)])
        return cls(start, np.arange(start[-1]), int(start[-1]))

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))

    def transposed(self) -> Incidence:
        start = np.concatenate([[0], np.cumsum(np.bincount(self.column, minlength=self.width))])
        return Incidence(start, self.rows()[np.argsort(self.column, kind="stable")], len(self.start) - 1)

    def row_sizes(self, other: Incidence) -> np.ndarray:
        """Entries that each row brings to the product with ``other``, equal ones counted apart."""
        ends = np.concatenate([[0], np.cumsum(np.diff(other.start)[self.column])])
        return ends[self.start[1:]] - ends[self.start[:-1]]

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the product's entries, in order.

        Each row of the product merges the rows of ``other`` that its columns name.
        """
        size = np.diff(other.start)[self.column]
        before = np.cumsum(size) - size
        entry = np.arange(size.sum()) + np.repeat(other.start[self.column] - before, size)
        keys = np.repeat(self.rows(), size) * other.width + other.column[entry]
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        return np.divmod(keys[new], max(other.width, 1))


class Alignment:
    """Two tokenizers' tokens of some texts.

    A text that is null or empty, or that either tokenizer does not give back byte by
    byte, has no tokens.  Tokens and groups are numbered through all texts.
    """

    def __init__(self, texts: list[str | None], a: TokenizerFile, b: TokenizerFile):
        given = [t or "" for t in texts]
        tokens = [(used, used.encode(given)) for used in map(encoder, (a, b))]
        whole = [t != "" and all(b"".join(map(used.token_bytes.__getitem__, ids[i])) == b" " + t.encode()
                                 for used, ids in tokens) for i, t in enumerate(given)]
        #: For either tokenizer: ids and texts of all tokens.
        self.ids, self.text, matrices = [], [], []
        for used, ids in tokens:
            kept = [x if ok else [] for x, ok in zip(ids, whole)]
            self.ids.append(np.fromiter(chain.from_iterable(kept), np.int64))
            self.text.append(np.repeat(np.arange(len(texts)), [len(x) for x in kept]))
            matrices.append(Incidence.of_lengths(used.lengths[self.ids[-1]]))
        #: Pairs of overlapping tokens, as two arrays of their numbers.
        self.links = matrices[0].times(matrices[1].transposed())
        ends = [m.start[1:] for m in matrices]
        cuts = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        #: For either tokenizer the groups of all tokens, and the text of each group.
        self.group = [np.searchsorted(cuts, e) for e in ends]
        self.group_text = self.text[0][np.searchsorted(ends[0], cuts)]
        groups = [Incidence(np.arange(len(g) + 1), g, len(cuts)) for g in self.group]
        #: For each token of ``a``, how many tokens of ``b`` share its group.
        self.group_links = groups[0].row_sizes(groups[1].transposed())

    def written_groups(self, n_texts: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers in order."""
        words = []
        for ids, group, end in zip(self.ids, self.group, "|;"):
            last = np.append(group[1:] != group[:-1], True)
            words += [f"{i}{end}" if done else f"{i}," for i, done in zip(ids.tolist(), last.tolist())]
        a, b = self.group
        order = np.argsort(np.concatenate([2 * a, 2 * b + 1]), kind="stable")
        words = [words[i] for i in order.tolist()]
        ends = np.cumsum(sum(np.bincount(t, minlength=n_texts) for t in self.text)).tolist()
        return ["".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends)]


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that a part has no more than CHARACTERS_AT_ONCE unless in one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        part = np.cumsum(sizes) // CHARACTERS_AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)] if len(batch) else []
        yield from (batch.slice(i, j - i) for i, j in zip(starts, starts[1:]))


def token_groups(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """``doc_id, n, a_ids, b_ids``: the smallest pieces of each text that are whole tokens of both.

    Pieces are numbered from 0 through the text; documents without tokens have none.
    """
    files = docs.sparkSession.sparkContext.broadcast((a, b))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            found = Alignment(batch["text"].to_pylist(), *files.value)
            ids = [pa.ListArray.from_arrays(
                pa.array(np.searchsorted(g, np.arange(len(found.group_text) + 1)), pa.int32()),
                pa.array(i, pa.int32())) for g, i in zip(found.group, found.ids)]
            first = np.searchsorted(found.group_text, found.group_text)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(found.group_text)), pa.array(np.arange(len(first)) - first),
                 *ids], ["doc_id", "n", "a_ids", "b_ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, n long, a_ids array<int>, b_ids array<int>"))


_COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string"


def _linked_ids(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """A row for each document: its counts, and how often it links which pairs of ids (``a, b, times``).

    ``block`` joins documents that follow each other in a task and have up to
    PAIRS_AT_ONCE pairs together.
    """
    files = docs.sparkSession.sparkContext.broadcast((a, b))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, pairs = TaskContext.get().partitionId() << 32, 0
        for batch in _in_parts(batches):
            n = len(batch)
            found = Alignment(batch["text"].to_pylist(), *files.value)
            (a_ids, b_ids), (row, column) = found.ids, found.links
            width = int(b_ids.max(initial=0)) + 1
            size = width * (int(a_ids.max(initial=0)) + 1)
            # one number for each text and pair of ids
            keys, times = np.unique(found.text[0][row] * size + a_ids[row] * width + b_ids[column],
                                    return_counts=True)
            starts = np.searchsorted(keys, np.arange(n + 1) * size)
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32()))
                     for x in (keys % size // width, keys % width, times)]
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.written_groups(n)]
            counts = [np.bincount(x, minlength=n) for x in (*found.text, found.group_text, found.text[0][row])]
            shared = np.bincount(found.text[0], found.group_links, minlength=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts), pa.array(shared), pa.array(groups, pa.string()),
                 pa.array(np.full(n, block)), *lists], schema.names)
            pairs += len(keys)
            if pairs > PAIRS_AT_ONCE:
                block, pairs = block + 1, 0

    schema = StructType.fromDDL(f"{_COUNTS}, block long, a array<int>, b array<int>, times array<int>")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, schema)


def aligned(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """How the tokens of ``a`` and ``b`` fit together in each of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_group_links, groups_sha256, n_best,
    count_sum``.  A pair of ids counts as often as documents link it.  ``count_sum``
    adds up the counts of the document's links; ``n_best`` are the links whose pair has
    the highest count of all pairs with its id of ``a``.  Documents without tokens have
    zeros and an empty digest.  Repeated rows count as documents of their own.

    Documents meet the counts in blocks: a block asks once for each pair that it holds,
    however many of its documents link it.
    """
    linked = stored(_linked_ids(docs, a, b), "linked-tokens")
    asked = (linked.select("block", F.explode(F.arrays_zip("a", "b")).alias("pair"))
             .groupBy("block", "pair.a", "pair.b").agg(F.count("*").alias("n")))
    asked = stored(asked, "linked-pairs")
    counts = asked.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    told = asked.select("block", "a", "b").join(counts.withColumn("best", best), ["a", "b"])

    def look_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        known = (pairs["a"].to_numpy().astype(np.int64) << 32) + pairs["b"].to_numpy()
        order = np.argsort(known)
        lists = [documents[c].combine_chunks() for c in ("a", "b", "times")]
        a_ids, b_ids, times = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        row = np.repeat(np.arange(len(documents)), lists[0].value_lengths().to_numpy())
        at = order[np.searchsorted(known, (a_ids << 32) + b_ids, sorter=order)]
        sums = []
        for value in (pairs["best"].to_numpy()[at], pairs["count"].to_numpy()[at]):
            total = np.zeros(len(documents), np.int64)
            np.add.at(total, row, times * value)
            sums.append(pa.array(total))
        return pa.table([*(documents[c] for c in names), *sums], names=[*names, "n_best", "count_sum"])

    names = [x.split()[0] for x in _COUNTS.split(", ")]
    return (linked.groupBy("block").cogroup(told.groupBy("block"))
            .applyInArrow(look_up, f"{_COUNTS}, n_best long, count_sum long"))


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE against SentencePiece on the documents in ``folder``.

    ``tokenizers`` is the folder with both files; by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    place = tokenizers or os.environ["TOKENIZER_DIR"]
    return aligned(read_documents(spark, folder), read_tokenizer(f"{place}/byte_bpe_50k.json"),
                   read_tokenizer(f"{place}/piece_bpe_32k.model"))
