"""Physical plans: filters and column pruning reach the Parquet scan, top-k is a
single operator, and no Python evaluation sits in the hot path."""

from __future__ import annotations

from erfwise import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted") and \
        df._jdf.queryExecution().explainString(
            df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_top_suburbs_prunes_and_pushes_down(spark, small_tables):
    text = _formatted(jobs.top_suburbs(spark, small_tables))
    assert "PushedFilters: [IsNotNull(sq_meters), IsNotNull(price_zar), GreaterThan(sq_meters,0)]" in text
    assert "ReadSchema: struct<region:string,suburb:string,price_zar:bigint,sq_meters:int>" in text
    assert "TakeOrderedAndProject" in text


def test_reports_have_partial_aggregation(spark, small_tables):
    text = _formatted(jobs.luxury_share(spark, small_tables))
    assert text.count("HashAggregate") >= 2


def test_no_python_evaluation_in_batch_jobs(spark, small_tables):
    for job in (jobs.top_suburbs, jobs.lease_status_three_state, jobs.log_records_table,
                jobs.landing_csv_cells, jobs.job_runs, jobs.retention_report):
        plan = _plan(job(spark, small_tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_log_queries_filter_before_the_shuffle(spark, small_tables):
    tree = _formatted(jobs.errors_by_component(spark, small_tables)).split("\n\n")[0]
    lines = tree.splitlines()
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    filters = [i for i, line in enumerate(lines) if "Filter" in line]
    # Operators printed below an exchange run before it, in the map stage.
    assert filters and min(filters) > first_exchange
