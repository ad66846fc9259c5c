"""Job metrics reporting."""

import json
import logging

from jobsieve.folders import Folder

log = logging.getLogger("jobsieve")


def report(out: Folder, job: str, **metrics: object) -> None:
    """Log a job's metrics and write them to the next numbered file in ``<out>/reports/<job>``."""
    log.info("%s: %s", job, json.dumps(metrics))
    folder = out / "reports" / job
    folder.write_json(f"{len(folder.names()) + 1:06}.json", metrics)


def read_last_report(out: Folder, job: str) -> dict:
    """Return the metrics from the job's latest report."""
    folder = out / "reports" / job
    return folder.read_json(folder.names()[-1])
