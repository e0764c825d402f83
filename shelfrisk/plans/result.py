"""The result type and helpers shared by all jobs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if

log = logging.getLogger("shelfrisk")


@dataclass(frozen=True)
class JobResult:
    """A job's main output as written to storage, and its operational metrics."""

    table: DataFrame
    report: Mapping[str, Any]


def finish_job(job_name: str, table: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the output table as a `JobResult`."""
    log.info("%s finished: %s", job_name, report)
    return JobResult(table, report)


def observe_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Count the rows matching each condition while `df` is written, avoiding a second scan.

    Returns the observed DataFrame to write, and a function that returns the counts after the write completes.
    """
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.observe(observation, *count_exprs), lambda: observation.get


def validate_paths(**paths: str | None) -> None:
    """Raise `ValueError` if a path is unset or duplicated, before anything is read or overwritten."""
    missing = [name for name, path in paths.items() if not path]
    if missing:
        raise ValueError(f"No path given for: {', '.join(missing)}")
    if len({path.rstrip("/") for path in paths.values()}) < len(paths):
        raise ValueError(f"These paths must differ: {', '.join(paths)}")
