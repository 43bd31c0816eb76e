"""Writer helpers and file operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def create_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = (), dynamic: bool = False
) -> DataFrameWriter:
    """Return a writer that overwrites the whole table or, if `dynamic`, only the partitions present in `df`.

    The partition overwrite mode is set explicitly so that it does not depend on the session config.
    """
    overwrite_mode = "dynamic" if dynamic else "static"
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )


def optimize_for_lookups(writer: DataFrameWriter) -> DataFrameWriter:
    """Use small Parquet row groups and pages, so that filters on sorted columns can skip most of them."""
    limits = {
        "block.row.count.limit": 2**16,
        "page.row.count.limit": 2**9,
        "dictionary.page.size": 2**14,
    }
    return writer.options(
        **{f"parquet.{name}": limit for name, limit in limits.items()}
    )


def with_part_file_prefix(writer: DataFrameWriter, prefix: str) -> DataFrameWriter:
    return writer.option("mapreduce.output.basename", prefix)


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of `df`, including empty files. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class Location:
    """A path on any file system that the session can read: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename the file to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri()} to {target.uri()}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create(self, content: bytes = b"") -> None:
        """Create a small file with the given content. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def find(self, suffix_glob: str) -> str | None:
        """Search recursively for a path whose trailing components match the glob. Return None if none do."""
        dir_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri().rstrip("/"))
        while self._glob(f"{dir_glob}/*"):
            if matches := self._glob(f"{dir_glob}/{suffix_glob}"):
                return matches[0].getPath().toString()
            dir_glob += "/*"
        return None

    def _glob(self, pattern: str) -> Sequence:
        return self._system.globStatus(Location(self._spark, pattern)._path)


class ManagedFolder(Location):
    """A directory that this run creates with a unique random name. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "chartloom"):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self, *path_parts: str) -> None:
        """Recursively delete the directory, or only the subpath given by `path_parts`."""
        self._system.delete(
            Location(self._spark, "/".join([self.path, *path_parts]))._path, True
        )

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
