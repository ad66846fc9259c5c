"""The ten-column CSV backup of saved jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobsieve.functions.text import or_default
from jobsieve.functions.times import format_timestamp
from jobsieve.functions.urls import classify_apply_url
from jobsieve.sinks.tables import NumberedFolders

SCHEMA = """
    source_job_id string, title string, company string, location string, zipcode string,
    board_url string, apply_url string, date_extracted string, is_non_easy_apply boolean,
    job_url_type string
"""

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted newlines make a file unsplittable, so files are kept small enough for one task.
ROWS_PER_FILE = 500_000


class CsvBackup(NumberedFolders):
    """Append-only batches of CSV files, each file with a header row."""

    def append_once(self, jobs: DataFrame, batch: int) -> None:
        """Write ``jobs``, given in the history schema, as ``batch`` unless it already exists."""
        if self.has(batch):
            return
        backup_df = jobs.select(
            col("job_id").alias("source_job_id"),
            "title",
            "company",
            "location",
            "zipcode",
            col("url").alias("board_url"),
            "apply_url",
            format_timestamp("date_extracted").alias("date_extracted"),
            (~or_default("is_easy_apply", False)).alias("is_non_easy_apply"),
            classify_apply_url("apply_url", "is_easy_apply").alias("job_url_type"),
        )
        writer = backup_df.fillna("").write.options(
            **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )
        with self.part(batch).publishing() as staging:
            writer.csv(staging.path, quoteAll=True)

    def append(self, jobs: DataFrame) -> None:
        self.append_once(jobs, self.next_number())

    def read(self) -> DataFrame:
        """Read all rows written so far, with their ``batch`` number."""
        reader = self.folder.spark.read.schema(f"{SCHEMA}, batch int").options(
            **CSV_OPTIONS
        )
        return reader.csv(self.folder.path, multiLine=True).fillna("")
