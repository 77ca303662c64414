"""Read-only directory utilities for any file system that Spark supports."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Folder:
    """A path on the Hadoop file system given by its URI scheme (e.g. ``hdfs:``, ``s3a:``), or on the default one."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, *parts: str) -> str:
        """Join path components onto this directory's path."""
        return "/".join([self.path, *parts])

    def has(self, *parts: str) -> bool:
        """Return whether the child path exists. With no arguments, check the directory itself."""
        return self._files.exists(self._to_path(self.child(*parts)))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._to_path(self.path))

    def names(self, *parts: str) -> list[str]:
        """Return the sorted entry names of this directory or the given child, or an empty list if it doesn't exist."""
        if not self.has(*parts):
            return []
        statuses = self._files.listStatus(self._to_path(self.child(*parts)))
        # Fetch all paths as one "{path,path}" string, because thousands of individual Py4J calls take seconds.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(re.findall(r"/([^/]*?)(?:,[\w+.-]+:|\}$)", listing))
