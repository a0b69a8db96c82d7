"""Folder utilities for any Hadoop-compatible file system available to the session."""

from urllib.parse import urlparse

from pyspark.sql import SparkSession


def to_local_path(path: str) -> str:
    """Convert `path` to a local file system path, for libraries that open files directly."""
    parsed_url = urlparse(path)
    if parsed_url.scheme not in ("", "file"):
        raise ValueError(f"{path} is not on a mounted file system")
    return parsed_url.path


class Folder:
    """A folder that may not exist yet. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def escaped_uri(self) -> str:
        """The percent-encoded `uri`, as `pyarrow.fs` requires. Spark expects the unencoded form."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        """Create the folder and its parents, if they are missing."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        entries = (
            self._files.listStatus(self._hadoop_path(self.path))
            if self.exists()
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, which appears atomically even in an object store."""
        self._files.create(self._hadoop_path(self.path, name), False).close()

    def move_in(self, source: str, name: str) -> None:
        """Move the file or folder `source` into this folder as `name`, which must not exist yet."""
        self.create()
        target = self._hadoop_path(self.path, name)
        if self._files.exists(target) or not self._files.rename(
            self._hadoop_path(source), target
        ):
            raise OSError(f"cannot move {source} to {self.path}/{name}")
