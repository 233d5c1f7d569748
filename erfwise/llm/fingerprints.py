"""Document fingerprints: the smallest hashes of a text's shingles.

A shingle is a run of nine characters; a shorter text is one shingle.  The smallest
hashes are a random sample of the distinct shingles, the same sample wherever a
shingle stands.  So two fingerprints tell how much two texts share, and the
fingerprint of a whole follows from those of its parts.

A fingerprint is an array of longs in ascending order.  Everything here is built from
Spark's own column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erfwise.llm.documents import read_documents

#: Hashes kept of a text; the standard error of a resemblance r is sqrt(r * (1 - r) / SIZE).
SIZE = 64
SHINGLE = 9
#: Characters of a text whose shingles are in memory at once.
PIECE = 1 << 16


def _no_hashes() -> Column:
    return F.array().cast("array<bigint>")


def _least(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, SIZE)


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of all shingles that two fingerprints stand for."""
    return _least(F.array_union(a, b))


def part_fingerprint(text: Column) -> Column:
    """Fingerprint of the whole shingles in ``text``: empty for null and for texts shorter than one.

    Merge the parts of a text to get its fingerprint; each part has to begin
    ``SHINGLE - 1`` characters before the last one's end.
    """
    def piece(at: Column) -> Column:
        shingles = F.regexp_extract_all(F.substring(text, at + 1, F.lit(PIECE + SHINGLE - 1)),
                                        F.lit(f"(?s)(?=(.{{{SHINGLE}}}))."), F.lit(1))
        return _least(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s))))

    starts = F.sequence(F.lit(0), F.coalesce(F.length(text), F.lit(0)), F.lit(PIECE))
    return F.coalesce(F.aggregate(starts, _no_hashes(), lambda found, at: merged(found, piece(at))), _no_hashes())


def whole_fingerprint(parts: Column, text: Column) -> Column:
    """Fingerprint of ``text``, given the merged fingerprint of its parts.  Null counts as empty."""
    return F.when(F.size(parts) > 0, parts).when(F.length(text) > 0, F.array(F.xxhash64(text))).otherwise(_no_hashes())


def fingerprint(text: Column) -> Column:
    """Fingerprint of ``text``; null and empty texts have an empty one."""
    return whole_fingerprint(part_fingerprint(text), text)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty texts.

    Exact where both texts together have no more than ``SIZE`` shingles.
    """
    both = merged(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has as well; 1 if the first is empty.

    Null if the second text is so much larger that the sample of both holds no
    shingle of the first.
    """
    own = F.array_intersect(merged(a, b), a)
    return (F.when(F.size(a) == 0, 1.0)
            .when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own)))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / share)


def merged_by(df: DataFrame, *keys: str, column: str = "fingerprint") -> DataFrame:
    """``keys`` and the merged fingerprint of each group of rows, such as all documents of a source.

    Every task first cuts its own rows of a group to the smallest hashes, so a
    large group costs no more than a small one.  Groups without a shingle are left out.
    """
    smallest = Window.partitionBy(*keys).orderBy("hash")
    return (df.select(*keys, F.explode(column).alias("hash")).distinct()
            .withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= SIZE)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(column)))


def _part_of(value: Column, bounds: list[int]) -> Column:
    """Number of the last of the ascending ``bounds`` that is not above ``value``, by halving."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    array = F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0),
                       lambda at, step: F.when(F.get(array, at + step) <= value, at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) with ``part`` and ``copy``, for windows over the next document by id.

    Each ``part`` is a range of ids of about equal size, so no task orders all documents.
    The first document of the next part stands at its end once more, as a ``copy``; the
    first of all follows the last.  Rows without an id stand before the others.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("tie", F.xxhash64("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.min("place"), F.percentile_approx("place", shares, 4 * parts)).first()
    bounds = sorted({found[0] or 0, *(found[1] or [])})
    part = _part_of(F.col("place"), bounds)
    # every bound is the id of a document, the first of its part
    first = docs.where(F.col("place").isin(bounds)).groupBy("place").agg(
        F.min_by(F.struct("doc_id", "text", "tie"), "tie").alias("row")).select("place", "row.*")
    return (docs.withColumns({"part": part, "copy": F.lit(False)})
            .unionByName(first.withColumns({"part": F.pmod(part - 1, F.lit(len(bounds))), "copy": F.lit(True)})))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How well fingerprints of ``docs`` (``doc_id, text``) tell an edited text from another document's.

    The edited text is the document's own with the last quarter of its characters
    replaced by as many (or all) of the next document by id; the first document follows
    the last.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``: the likeness of the document's
    fingerprint to that of the edited text, and to that of the next document.

    A null text counts as empty.  Rows that share an id follow each other by a hash of
    their texts.
    """
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("part").orderBy("copy", "place", "tie")
    n_chars = F.length("text")
    cut = F.expr("length(text) div 4").cast("int")
    kept = n_chars - cut
    # what is kept has its shingles in common; those across the cut belong to what follows it
    behind = F.greatest(kept - (SHINGLE - 1), F.lit(0)) + 1
    head = F.substring("text", F.lit(1), kept)
    put_in = F.substring(F.coalesce("next", F.lit("")), F.lit(1), cut)
    prints = (rows.withColumn("next", F.lead("text").over(order))
              .withColumns({"common": part_fingerprint(head), "edited": F.concat(head, put_in)})
              .withColumns({"own": part_fingerprint(F.substring("text", behind, n_chars)),
                            "other": part_fingerprint(F.substring("edited", behind, F.length("edited")))})
              .select("part", "copy", "place", "tie", "doc_id", n_chars.cast("long").alias("n_chars"),
                      F.sha2("edited", 256).alias("edited_sha256"),
                      whole_fingerprint(merged(F.col("common"), F.col("own")), F.col("text")).alias("fingerprint"),
                      whole_fingerprint(merged(F.col("common"), F.col("other")), F.col("edited"))
                      .alias("edited_fingerprint")))
    return (prints.withColumn("next", F.lead("fingerprint").over(order)).where(~F.col("copy"))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    resemblance(F.col("fingerprint"), F.col("next")).alias("near_next")))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda h: F.hex(h)), ",")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents in ``folder`` and of their edited texts, as strings."""
    found = edited_fingerprints(read_documents(spark, folder))
    return found.withColumns({c: as_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})
