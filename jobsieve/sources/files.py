"""Build landed tables from raw files: hand-written YAML workflows and collector logs."""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    monotonically_increasing_id,
)

from jobsieve.operators.running import number_rows
from jobsieve.settings import MASKED_PASSWORD
from jobsieve.sources.schemas import SCHEMAS

# Pickle the YAML reader by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholder for a real password, since validation only checks that one is set.
REDACTED_PASSWORD = "(withheld)"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files at ``path`` into the ``log_lines`` schema."""
    lines = spark.read.text(str(path)).select(
        col("_metadata.file_path").alias("log_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place_in_split"),
        col("value").alias("line"),
    )
    numbered = number_rows(lines, ["log_file", "split", "place_in_split"], "line_id")
    return numbered.select("line_id", "log_file", "line")


def read_workflow_files(spark: SparkSession, path: str) -> DataFrame:
    """Read YAML files at ``path`` into the ``candidate_configs`` schema. Requires PyYAML.

    Each file defines one workflow: its ``settings``, ``candidates`` and ``workflow_id``, which
    defaults to the file's 1-based position when sorted by path. Passwords are redacted.
    """
    files = spark.read.text(str(path), wholetext=True).select(
        "_metadata.file_path", "value"
    )
    # Numbering materializes its input, so pass only the paths; the contents still hold passwords.
    paths = number_rows(files.select("file_path"), ["file_path"], "file_no")
    files = files.join(paths, "file_path")
    entries = files.mapInArrow(
        _decode_workflows, "file_no bigint, pos bigint, entry string"
    )
    entry = from_json("entry", SCHEMAS["candidate_configs"], {"mode": "FAILFAST"})
    numbered = number_rows(entries, ["file_no", "pos"], "number")
    return numbered.select(inline(array(entry.withField("config_id", col("number")))))


def _decode_workflows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        workflow = _load_yaml(file["value"], file["file_path"])
        settings = workflow.get("settings") or {}
        for name in ("default_keywords", "blacklist_words"):
            if isinstance(settings.get(name), list):
                settings[name] = ",".join(map(str, settings[name]))
        file_no = file["file_no"]
        shared_fields = {
            "workflow_id": workflow.get("workflow_id", file_no + 1),
            "settings": settings,
        }
        entries = [
            {
                "file_no": file_no,
                "pos": pos,
                "entry": json.dumps(
                    _normalize_entry_keys(entry) | shared_fields, default=str
                ),
            }
            for pos, entry in enumerate(workflow.get("candidates") or [])
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _load_yaml(text: str, path: str) -> dict:
    import yaml

    try:
        return yaml.safe_load(text) or {}
    except yaml.YAMLError:
        # Suppress the parser's error: it quotes the offending line, which may contain a password.
        raise ValueError(f"{path} isn't valid YAML") from None


def _normalize_entry_keys(entry: dict) -> dict:
    """Strip the job board name from keys such as ``<board>_username`` and redact the password."""
    normalized = {}
    for key, value in entry.items():
        canonical_keys = (
            name for name in ("username", "password", "run_extract") if name in key
        )
        normalized[next(canonical_keys, key)] = value
    if str(normalized.get("password") or "").strip() not in ("", MASKED_PASSWORD):
        normalized["password"] = REDACTED_PASSWORD
    return normalized
