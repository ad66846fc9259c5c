"""Plain UTF-8 text output for people and log tools."""

from pyspark.sql import DataFrame

from jobsieve.folders import Folder
from jobsieve.sinks.tables import NumberedFolders


class TextFiles(NumberedFolders):
    """Text output that is fully regenerated on each write; the highest version is current."""

    label = "version"

    def write(self, df: DataFrame, text_column: str) -> Folder:
        """Write each ``text_column`` value followed by a newline, and return the new folder."""
        version = self.next_number()
        writer = df.select(*self.partition_by, text_column).write.partitionBy(
            *self.partition_by
        )
        with self.part(version).publishing() as staging:
            writer.text(staging.path)
        return self.part(version)
