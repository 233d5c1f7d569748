"""Failed job runs, reported while their logs are still growing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from erfwise.operators.runs import RUN_ENDS, RUN_START
from erfwise.session import use_keyed_state
from erfwise.sources.logs import parse_lines

_FAILURE = ("log_name string, start_line long, end_line long, component string, started long, failed long, "
            "error string, exception string, problem_count long")


class _RunFollower(StatefulProcessor):
    """For one log: how many lines it had so far, and the run that is open."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._lines = handle.getValueState("lines", "n long")
        self._run = handle.getValueState("run", "start_line long, component string, started long, problem_count long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        offsets, told = [], []
        for batch in rows:
            offsets.append(batch["byte_offset"].to_numpy())
            told += batch[batch["tells"]].to_dict("records")
        order = np.sort(np.concatenate(offsets))
        before = self._lines.get()[0] if self._lines.exists() else 0
        run = self._run.get() if self._run.exists() else None
        failed = []
        for record in sorted(told, key=lambda r: r["byte_offset"]):
            line = before + int(np.searchsorted(order, record["byte_offset"])) + 1
            if record["message"] == RUN_START:
                run = line, record["component"], _whole(record["time"]), 0
            if run:
                run = *run[:3], run[3] + int(record["problem"])
            if run and record["message"] in RUN_ENDS:
                if RUN_ENDS[record["message"]] == "FAILED":
                    failed.append((key[0], run[0], line, run[1], run[2], _whole(record["time"]), record["error"],
                                   record["exception"], run[3]))
                run = None
        self._lines.update((before + len(order),))
        if run:
            self._run.update(run)
        else:
            self._run.clear()
        if failed:
            yield pd.DataFrame(failed, columns=[c.split()[0] for c in _FAILURE.split(", ")]).astype(
                {"started": "Int64", "failed": "Int64"})

    def close(self) -> None:
        pass


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def failed_runs(lines: DataFrame) -> DataFrame:
    """Stream with a row for each run that fails, as soon as its log says so.

    ``lines`` holds ``log_file, byte_offset, value``, each line once and no line before an
    earlier one of its log.  A start message opens a run and the first end message before
    the next start closes it; runs that end otherwise are left out.  ``start_line`` and
    ``end_line`` number the lines of the log from 1; ``problem_count`` counts the run's
    ERROR and CRITICAL records.  Only records that begin, end or trouble a run reach the
    state; of other lines just the places are needed, to count them.
    """
    use_keyed_state(lines.sparkSession)
    parsed = parse_lines(lines)
    problem = F.coalesce(F.col("level").isin("ERROR", "CRITICAL"), F.lit(False))
    mark = F.coalesce(F.col("message").isin(RUN_START, *RUN_ENDS), F.lit(False))
    ends = F.col("message").isin(*RUN_ENDS)
    told = parsed.select(
        "log_file", "byte_offset", problem.alias("problem"), (mark | problem).alias("tells"),
        F.when(mark, F.col("message")).alias("message"), F.when(mark, F.col("component")).alias("component"),
        F.when(mark, F.unix_micros("timestamp")).cast("double").alias("time"),
        F.when(ends, F.col("error")).alias("error"), F.when(ends, F.col("exception")).alias("exception"))
    found = told.groupBy("log_file").transformWithStateInPandas(_RunFollower(), _FAILURE, "append", "none")
    return found.select("log_name", "start_line", "end_line", "component",
                        F.timestamp_micros("started").alias("started_at"),
                        F.timestamp_micros("failed").alias("failed_at"), "error", "exception", "problem_count")
