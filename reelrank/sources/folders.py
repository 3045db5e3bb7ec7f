"""Basic file operations for any file system that Spark can access."""

import hashlib

from pyspark.sql import SparkSession


def digest(*parts: object) -> str:
    """Return a short hash that identifies a combination of versions and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


class Folder:
    """A path on HDFS, an object store or a shared disk. An empty entry name refers to the path itself."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.has() and self._files.getFileStatus(self._root).isFile()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def version(self) -> str:
        """Return a fingerprint that changes whenever the files matching this path or glob pattern change."""
        statuses = [*(self._files.globStatus(self._root) or ())]
        sizes = [
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        ]
        # Object store directories have no modification time, so include the _SUCCESS marker, which does.
        if len(statuses) == 1 and statuses[0].isDirectory():
            statuses += self._files.globStatus(self._entry("_SUCCESS")) or ()
        return digest(
            sizes,
            [
                (status.getPath().toString(), status.getModificationTime())
                for status in statuses
            ],
        )

    def read(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write(self, name: str, text: str = "") -> None:
        """Write a small text file."""
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._files.setTimes(self._entry(name), epoch_millis, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries that the caller created in this run."""
        self._files.delete(self._hadoop_path(self._root, name), True)

    def remove_at_exit(self) -> None:
        """Delete this folder when the application exits. Use only for folders that the caller created in this run."""
        self._files.deleteOnExit(self._root)
