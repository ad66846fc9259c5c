"""Extract records from landed API responses, either bare JSON arrays or wrapped in an envelope."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    posexplode_outer,
    when,
)

from jobsieve.functions import json_values as js
from jobsieve.functions.text import null_to_empty
from jobsieve.sources.landed import read_table

SCHEDULE_ENDPOINT = "schedules/due"

# Reasons a response can be invalid, in order of precedence. The first match becomes its `fault`.
ERROR_TYPES = ["not_authorised", "other_status", "not_json", "broken_json", "no_list"]

# The order in which the backend sent its records.
RECORD_ORDER = ["fetched_at", "response_id", "pos"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, with ``items`` if valid or an error type in ``fault`` if not.

    A truncated body is rejected entirely, since a partial list would look complete. A body with
    duplicate keys is also rejected unless the session allows them, as one from `build_session` does.
    """
    status = col("status_code")
    content = col("content")
    is_ok = status.eqNullSafe(200)
    is_json = lower(null_to_empty("content_type")).contains("application/json")
    is_schedule = col("endpoint") == SCHEDULE_ENDPOINT
    payload = when(is_schedule, js.member(content, "schedules")).otherwise(
        js.member(content, "data")
    )
    error_type = (
        when(status.isin(401, 403), "not_authorised")
        .when(~is_ok, "other_status")
        .when(~is_json, "not_json")
        .when(content.isNull(), "broken_json")
        .when(col("items").isNull(), "no_list")
    )
    kind = when(is_schedule, "schedule").otherwise("candidate")
    return (
        responses.distinct()
        .withColumn(
            "content", when(is_ok & is_json, js.parse_json_lossless(col("body")))
        )
        .withColumn("items", coalesce(js.elements(content), js.elements(payload)))
        .withColumns({"kind": kind, "fault": error_type})
        .select("response_id", "endpoint", "kind", "fetched_at", "items", "fault")
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed API responses and parse them with `parse_responses`."""
    return parse_responses(read_table(spark, data_dir, "api_responses"))


def response_counts() -> dict[str, Column]:
    """Return aggregate expressions that count total and invalid parsed responses."""
    return {"answers": count("*"), "unusable_answers": count_if(col("items").isNull())}


def unwrap_records(responses: DataFrame) -> DataFrame:
    """Explode parsed responses to one row per object; ``record`` is a variant for `json_values`."""
    record = col("record")
    record_id = coalesce(
        *(js.as_text(js.member(record, key)) for key in ("candidate_id", "id"))
    )
    # posexplode_outer stops the optimizer from re-parsing each body just to filter empty arrays.
    return (
        responses.select("*", posexplode_outer("items").alias("pos", "record"))
        .filter(js.is_object(record))
        .select(
            "response_id",
            "pos",
            "kind",
            "fetched_at",
            record_id.alias("record_id"),
            "record",
        )
    )
