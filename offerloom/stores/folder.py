"""Directory operations on any file system Spark can access. Handles only metadata and small files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system that supports atomic directory renames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves to the same location in every job."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch the listing as a single string, since one JVM call per entry would be slow.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rsplit("/", 1)[-1] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def fingerprint(self) -> str:
        """Return a short hash of the URI, file count, size and modification time. No data is read."""
        metadata = (self.address, self.files_and_bytes(), self.modified_ms())
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time, raising ``OSError`` if the file system does not persist it."""
        self._files.setTimes(self._path, epoch_ms, -1)
        if self.modified_ms() != epoch_ms:
            raise OSError(f"the file system ignores modification times: {self.path}")

    def move_into(self, target_dir: Folder) -> None:
        """Atomically move this entry into ``target_dir``, keeping its name."""
        self._files.mkdirs(target_dir._path)
        if not self._files.rename(self._path, (target_dir / self.name)._path):
            raise OSError(f"could not move {self.path} into {target_dir.path}")

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._files.open(file_path._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        with self.publishing(name) as staging:
            stream = self._files.create(staging._path, False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds.

        The commit is atomic for readers. An existing entry is never overwritten.
        """
        staging = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        try:
            yield staging
            if target.exists():
                raise FileExistsError(target.path)
            if not self._files.rename(staging._path, target._path):
                raise OSError(f"could not publish {target.path}")
            # If the target directory was created concurrently, the rename moves the staging path
            # inside it, where it stays hidden.
            if not target.is_file() and (target / staging.name).exists():
                staging = target / staging.name
                raise FileExistsError(target.path)
        except BaseException:
            self._files.delete(staging._path, True)
            raise
