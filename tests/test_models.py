"""Price model accuracy on held-out sales, and anomaly flags on planted outliers."""

from __future__ import annotations

import datetime as dt
import json


from erfwise import jobs
from erfwise.operators import anomalies


def test_price_model_beats_mean_baseline(spark, small_tables):
    m = jobs.price_prediction(spark, small_tables).first()
    assert m.holdout_rows > 0 and m.train_rows > m.holdout_rows
    assert m.rmse_log < 0.8 * m.baseline_rmse_log
    assert m.r2_log > 0.3


def test_planted_row_count_and_burst_are_flagged(spark):
    rows, offset = [], 0
    base = dt.datetime(2024, 8, 1)

    def add(ts, **fields):
        nonlocal offset
        value = json.dumps({"timestamp": ts.isoformat(), "component": "LakeIngest", **fields})
        rows.append((len(rows), "logs/L/n/2024-08-01.log", offset, base, value))
        offset += len(value) + 1

    for h in range(48):
        add(base + dt.timedelta(hours=h), level="INFO", message="Data read completed",
            row_count=1000 + (h % 5))
        add(base + dt.timedelta(hours=h, minutes=5), level="ERROR" if h % 12 == 0 else "INFO",
            message="step")
    add(base + dt.timedelta(hours=20, minutes=30), level="INFO", message="Data read completed",
        row_count=250_000)
    for i in range(8):
        add(base + dt.timedelta(hours=30, minutes=i), level="ERROR", message="boom")
    df = spark.createDataFrame(
        rows, "line_id bigint, log_file string, byte_offset bigint, arrived_at timestamp, value string")
    got = {(r.anomaly_type, r.observed) for r in anomalies.log_anomalies(df).collect()}
    assert ("ROW_COUNT", 250000.0) in got
    assert ("FAILURE_BURST", 8.0) in got
    assert len(got) == 2
