"""Lease documents: compliance at document and line grain, header fields, copies
and reconciliation with the storage listing.

A lease is one row holding its whole text.  Classification is a projection, so
it runs inside the scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erfwise.functions.compliance import (
    COMPLIANT, ERROR_EMPTY, STANDARD_TERMS, TWO_TERMS, compliance_status, matches_terms, three_state_status)
from erfwise.functions.text import iso_date, labelled_field, split_lines

CONTRACTS_PREFIX = "raw/contracts/"


def classify_documents(leases: DataFrame, whole_word: bool = False,
                       ingestion_time: Column | None = None) -> DataFrame:
    """One row per lease file with its body, an ingestion time shared by the run,
    and its status under the standard rule (null and empty bodies are non-compliant)."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return leases.select(
        "source_file", "document_body", stamp.alias("ingestion_time"),
        compliance_status(F.col("document_body"), STANDARD_TERMS, whole_word)
        .alias("compliance_status"))


def document_status(leases: DataFrame, whole_word: bool = False) -> DataFrame:
    """``source_file`` and its two-state compliance status."""
    return leases.select("source_file",
                         compliance_status(F.col("document_body"), STANDARD_TERMS, whole_word)
                         .alias("compliance_status"))


def three_state(leases: DataFrame) -> DataFrame:
    """``source_file`` and its status, with 'ERROR_EMPTY' for null or empty bodies."""
    return leases.select("source_file",
                         three_state_status(F.col("document_body")).alias("compliance_status"))


def lease_lines(leases: DataFrame) -> DataFrame:
    """One row per text line of every lease: ``source_file``, ``line_no`` and ``line``.

    Lines end at LF, CR LF or CR; blank lines are kept, a final terminator adds
    no line, and null or empty bodies give none.  Each document is split by the
    task that read it; nothing is shuffled.
    """
    return leases.select(
        "source_file",
        F.posexplode(split_lines(F.col("document_body"))).alias("line_index", "line")
    ).select("source_file", (F.col("line_index") + 1).alias("line_no"), "line")


def classify_lines(leases: DataFrame, groups=STANDARD_TERMS,
                   ingestion_time: Column | None = None) -> DataFrame:
    """Line-grain compliance table: every line is classified on its own."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return lease_lines(leases).select(
        F.col("line").alias("document_body"), "source_file", stamp.alias("ingestion_time"),
        compliance_status(F.col("line"), groups).alias("compliance_status"))


def catalog_contracts(leases: DataFrame) -> DataFrame:
    """Line-grain ids and statuses under the two-term rule.

    Ids are unique 64-bit integers; their values depend on the partitioning.
    """
    return lease_lines(leases).select(
        F.monotonically_increasing_id().alias("contract_id"),
        compliance_status(F.col("line"), TWO_TERMS).alias("compliance_status"))


def header_fields(leases: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Date, landlord, tenant and property from each lease's labelled header lines.

    Columns named in ``keep`` are carried through.
    """
    lines = split_lines(F.col("document_body"))
    with_lines = leases.select("source_file", *keep, lines.alias("_lines"))
    date_text = labelled_field(F.col("_lines"), "date")
    return with_lines.select(
        "source_file",
        date_text.alias("lease_date_text"),
        iso_date(date_text).alias("lease_date"),
        labelled_field(F.col("_lines"), "landlord").alias("landlord"),
        labelled_field(F.col("_lines"), "tenant").alias("tenant"),
        labelled_field(F.col("_lines"), "property").alias("property"), *keep)


def duplicate_bodies(leases: DataFrame) -> DataFrame:
    """Bodies shared by two or more files: the smallest path, the count and all paths.

    Files are grouped by a SHA-256 digest of the body (plus its length), so the
    shuffle moves 40 bytes per file instead of the whole text.
    """
    body = F.col("document_body")
    keyed = leases.where(body.isNotNull() & (body != F.lit(""))).select(
        F.sha2(body, 256).alias("_digest"), F.length(body).alias("_len"), "source_file")
    grouped = keyed.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("source_file").alias("first_file"),
        F.collect_list("source_file").alias("_files"))
    return (grouped.where(F.col("copies") >= 2)
            .select("first_file", "copies", F.sort_array("_files").alias("files")))


def reconcile_files(lake_files: DataFrame, leases: DataFrame,
                    prefix: str = CONTRACTS_PREFIX) -> DataFrame:
    """Join the storage listing of lease files with the texts read.

    A full outer join on the path flags files listed but not read, read but not
    listed, unreadable or empty (all 'ERROR_EMPTY'); readable files get their
    document-grain status.  Texts are classified before the join, so it moves only
    paths and statuses.
    """
    body = F.col("document_body")
    own = F.when(body.isNotNull() & (body != F.lit("")), compliance_status(body))
    read = leases.select(F.col("source_file").alias("path"), own.alias("_status"), F.lit(True).alias("_read"))
    listed = lake_files.select("path", "length", F.lit(True).alias("_listed"))
    wanted = F.col("path").startswith(prefix) & ~F.col("path").endswith("/")
    status = F.when(F.col("_status").isNull() | (F.coalesce("length", F.lit(1)) == 0), F.lit(ERROR_EMPTY))
    return (listed.join(read, "path", "full_outer").where(F.col("_read").isNotNull() | wanted)
            .select("path", F.coalesce("_listed", F.lit(False)).alias("listed"),
                    F.coalesce("_read", F.lit(False)).alias("read"), "length",
                    status.otherwise(F.col("_status")).alias("status")))


def compliance_by_month(leases: DataFrame) -> DataFrame:
    """Lease files landed per UTC calendar month and three-state status."""
    return (leases.select(F.trunc(F.to_date("landed_at"), "month").alias("month"),
                          three_state_status(F.col("document_body")).alias("compliance_status"))
            .groupBy("month", "compliance_status")
            .agg(F.count(F.lit(1)).alias("lease_count")))


def clause_variants(leases: DataFrame) -> DataFrame:
    """Lease files per UTC landing month and wording of the two clauses the rule looks for.

    ``disclosure`` tells how 'defect disclosure' is written: PLAIN (as the rule wants
    it), HYPHENATED, SPLIT over other white space, or NONE.  ``identity`` tells whether
    an identity term stands as a WHOLE_WORD, only INSIDE_WORD, or nowhere (NONE).
    """
    body = F.lower("document_body")
    disclosure = (F.when(body.contains("defect disclosure"), "PLAIN")
                  .when(body.rlike(r"(?U)defect\s*+-[\s-]*+disclosure"), "HYPHENATED")
                  .when(body.rlike(r"(?U)defect\s++disclosure"), "SPLIT").otherwise("NONE"))
    identity = (F.when(matches_terms(F.col("document_body"), STANDARD_TERMS[1:], whole_word=True),
                       "WHOLE_WORD")
                .when(body.contains("fica"), "INSIDE_WORD").otherwise("NONE"))
    return (leases.groupBy(F.trunc(F.to_date("landed_at"), "month").alias("month"),
                           disclosure.alias("disclosure"), identity.alias("identity"))
            .agg(F.count(F.lit(1)).alias("lease_count")))


#: A lease landing more than this many days after its signing date counts as late.
LATE_LEASE_DAYS = 30


def landing_lag_by_month(leases: DataFrame, late_days: int = LATE_LEASE_DAYS) -> DataFrame:
    """Per UTC month of landing: leases, leases with a valid header date, and the
    days from that date to landing (mean to 2 places, maximum, and late count).

    The header date comes from the labelled ``Date:`` line; parsing is a
    projection over one scan and the monthly figures one aggregate.
    """
    from erfwise.functions.numeric import exact_sum, rounded_mean

    dated = header_fields(leases, keep=("landed_at",))
    lag = F.datediff(F.to_date("landed_at"), F.col("lease_date"))
    grouped = dated.groupBy(F.trunc(F.to_date("landed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("leases"),
        F.count("lease_date").alias("dated_leases"),
        exact_sum(lag * 100).alias("_lag_sum"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > late_days).alias("late_leases"))
    return grouped.select(
        "month", "leases", "dated_leases",
        (rounded_mean(F.col("_lag_sum"), F.col("dated_leases")) / 100).alias("avg_lag_days"),
        "max_lag_days", "late_leases")


def follow_up_list(leases: DataFrame) -> DataFrame:
    """Every lease that fails the compliance check, what it lacks and whom to contact.

    Files with the same text are one lease, named by the smallest path; each null or
    empty file stands alone.  Each task first sums up its own copies, and only a digest of
    the text is shuffled.
    """
    body = F.col("document_body")
    lowered = F.lower(F.coalesce(body, F.lit("")))
    empty = F.coalesce(body == "", F.lit(True))
    failing = (leases.withColumn("compliance_status", three_state_status(body))
               .where(F.col("compliance_status") != COMPLIANT))
    found = header_fields(failing.withColumns({
        "lacks_disclosure": ~lowered.contains("defect disclosure"),
        "lacks_identity": ~(lowered.contains("fica") | lowered.contains("verification")),
        "_lease": F.when(empty, F.col("source_file")).otherwise(F.sha2(body, 256)), "_empty": empty}),
        keep=("landed_at", "compliance_status", "lacks_disclosure", "lacks_identity", "_lease", "_empty"))
    facts = ("compliance_status", "landlord", "tenant", "property", "lacks_disclosure", "lacks_identity")
    return (found.groupBy("_empty", "_lease").agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"), *(F.max(name).alias(name) for name in facts))
        .select("source_file", "copies", "first_landed_at", *facts))
