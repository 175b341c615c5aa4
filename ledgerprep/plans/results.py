"""The job result type, and a helper that writes reports and counts alongside the job's output."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from ledgerprep.session import run_concurrently
from ledgerprep.sources.folders import HadoopFolder
from ledgerprep.sources.outputs import write_json_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's stored main output, its row counts, and its reports keyed by name."""

    rows: DataFrame
    counts: Mapping[str, float] = field(default_factory=dict)
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def finalise_job(
    df: DataFrame,
    output_dir: str,
    counts: Mapping[str, float] | None = None,
    reports: Mapping[str, DataFrame] | None = None,
    stored: Mapping[str, DataFrame] | None = None,
) -> JobResult:
    """Write each report as JSON records to ``<output_dir>/<name>``, and counts to ``counts.json``.

    ``stored`` holds the reports that the job has already written.
    """
    reports = reports or {}
    writes = (
        partial(write_json_records, report, f"{output_dir}/{n}")
        for n, report in reports.items()
    )
    stored = {
        **dict(zip(reports, run_concurrently(df.sparkSession, *writes))),
        **(stored or {}),
    }
    if counts:
        HadoopFolder(df.sparkSession, output_dir).publish_text(
            "counts.json", json.dumps(counts)
        )
    log.info(
        "finished %s: counts %s, reports %s", output_dir, counts or {}, list(stored)
    )
    return JobResult(df, counts or {}, stored)
