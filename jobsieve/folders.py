"""Directory operations on any Hadoop-compatible file system available to Spark."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system; ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def make(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def publish_as(self, target: "Folder") -> None:
        """Move the directory to ``target`` with a single rename; raise if it already exists."""
        fs, path = self.hadoop()
        # If the target is created concurrently, the rename nests this directory inside it.
        if (
            target.exists()
            or not fs.rename(path, target.hadoop()[1])
            or (target / path.getName()).exists()
        ):
            raise FileExistsError(f"{target.path} was written by another job")

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden staging directory and rename it to this path on success."""
        staging = (
            Folder(self.spark, self.path.rpartition("/")[0]) / f"_staging-{uuid4().hex}"
        )
        yield staging
        staging.publish_as(self)

    def write_json(self, name: str, value: dict) -> None:
        """Create a small JSON file in the directory."""
        fs, path = (self / name).hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(value).encode() + b"\n")

    def read_json(self, name: str) -> dict:
        fs, path = (self / name).hadoop()
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())
