"""Directory listing and small text file I/O through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local, HDFS or object-store path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(hadoop_conf)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        entries = self._files.globStatus(self._as_path(self._path, f"{prefix}*")) or ()
        return [entry.getPath().getName() for entry in entries]

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._as_path(self._path, name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises FileExistsError if the target exists or the rename fails."""
        source, target = (
            self._as_path(self._path, entry_name) for entry_name in (name, new_name)
        )
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"Another writer has already published {self.path}/{new_name}"
            )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._as_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
