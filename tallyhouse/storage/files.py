"""Small-file I/O and directory listings on any file system Spark is configured to access."""

from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


class Location:
    """A path on one of the cluster's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._hadoop_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted absolute paths under this directory that match a glob pattern."""
        matches = self._system.globStatus(self._hadoop_path(self._path, pattern))
        return [match.getPath().toString() for match in matches or ()]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically create or overwrite the file, so readers never see a partial write."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        temp_path, target = (
            self._system.makeQualified(path) for path in (self._draft(text), self._path)
        )
        hadoop_fs.FileContext.getFileContext(
            target.toUri(), self._system.getConf()
        ).rename(temp_path, target, options)

    def create_text(self, text: str) -> None:
        """Atomically create the file. Raise `FileExistsError` if it already exists."""
        temp_path = self._draft(text)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def _draft(self, text: str):
        temp_path = self._hadoop_path(self._path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path


class TemporaryFolder(Location):
    """A new directory under `parent` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, join_path(parent, f"temporary-{uuid4().hex}"))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
