"""Access to the DuckDB SQL, kept beside the operators and plans, that states each job's result.

Each ``.sql`` file states, for the raw tables registered as views under their
own names, what one job returns.  Tests run it with DuckDB and compare it with
the Spark job.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(relative_path: str) -> str:
    """Text of ``erfwise/<relative_path>``, e.g. ``"operators/top_suburbs.sql"``."""
    package, _, filename = relative_path.rpartition("/")
    anchor = "erfwise" + ("." + package.replace("/", ".") if package else "")
    return resources.files(anchor).joinpath(filename).read_text(encoding="utf-8")


def follow_up_sql() -> str:
    """The list of failing leases, built on the SQL for a lease's status and its header fields."""
    parts = {name: expected_sql(f"operators/{file}.sql").rstrip().rstrip(";") + "\n" for name, file in
             (("three_state", "lease_status_three_state"), ("header_fields", "lease_header_fields"))}
    return expected_sql("operators/lease_follow_up_list.sql").format(**parts)


def step_times_sql() -> str:
    """Times of run steps, built on the SQL for the parsed log table."""
    return expected_sql("operators/run_step_times.sql").replace(
        "({log_records})", f"({expected_sql('operators/log_records.sql').rstrip().rstrip(';')})")
