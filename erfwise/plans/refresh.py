"""Current tables rebuilt from all landed CSV exports.

Each refresh parses the landed lines once into a stored table, sets unusable lines
aside with the reason, and replaces the current table with the newest valid line of
every key.  A file landed again under another name therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erfwise.functions.pricing import is_clean_sale, is_luxury, price_per_sqm
from erfwise.operators.landing import newest_lines, parsed_compliance, parsed_sales
from erfwise.plans.ingest import ZeroRowsError
from erfwise.plans.joblog import JobLog
from erfwise.plans.storage import replace_table
from erfwise.session import stored


def refresh_sales(lines: DataFrame, dest: str, quarantine: str, log: JobLog | None = None) -> None:
    """Replace the cleaned sales at ``dest``, one folder per region.

    Raises :class:`~erfwise.plans.ingest.ZeroRowsError`, and leaves both tables alone,
    when no sales export holds a data line.
    """
    log = log or JobLog("LakeIngest")
    parsed = stored(parsed_sales(lines), "parsed-sales")
    if parsed.isEmpty():
        log.error("ETL Job Failed", issue=ZeroRowsError.issue, found=0, expected=1)
        raise ZeroRowsError("landed sales files hold no data rows")
    replace_table(parsed.where("reason is not null"), quarantine)
    newest = newest_lines(parsed.where(F.col("reason").isNull() & is_clean_sale()), "sale_id")
    replace_table(newest.select(
        "sale_id", "date", "region", "suburb", "property_type", "price_zar", "sq_meters",
        price_per_sqm().alias("price_per_sqm"), is_luxury().alias("is_luxury"), "file_path", "line_no"),
        dest, partition_by=("region",))
    log.info("Landed sales refreshed", destination=dest)


def refresh_compliance(lines: DataFrame, dest: str, quarantine: str, log: JobLog | None = None) -> None:
    """Replace the table of each contract's latest valid status at ``dest``."""
    log = log or JobLog("LakeIngest")
    parsed = stored(parsed_compliance(lines), "parsed-compliance")
    replace_table(parsed.where("reason is not null"), quarantine)
    replace_table(newest_lines(parsed.where("reason is null"), "contract_id")
                  .select("contract_id", "compliance_status", F.col("arrived_at").alias("updated_at")), dest)
    log.info("Landed compliance statuses refreshed", destination=dest)
