"""Parquet write options and file system operations that the DataFrame API lacks."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Most stored bytes are hex digits. Zstandard level 1 halves their size and is as fast as Snappy.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its own directories."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in this directory."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def data_files(self) -> dict[str, int]:
        """Return the size in bytes of each file that Spark would read, keyed by file name."""
        entries = (
            (entry.getPath().getName(), entry)
            for entry in self._files.listStatus(self._path)
        )
        return {
            name: entry.getLen()
            for name, entry in entries
            if not name.startswith(("_", "."))
        }

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Write ``lines`` to the small text file ``name``, which must not already exist."""
        with closing(
            self._files.create(self._new_path(self._path, name), False)
        ) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self, name: str) -> list[str]:
        """Read all lines of the small text file ``name``."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return stream.readAllBytes().decode().splitlines()

    def move(self, name: str, folder: "Folder", new_name: str | None = None) -> None:
        """Move the relative path ``name`` to another directory on the same file system, without overwriting."""
        source = self._new_path(self._path, name)
        target = self._new_path(folder._path, new_name or name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    def mark(self, name: str) -> None:
        """Create the empty marker file ``name``. A crash cannot leave it partially written."""
        self._files.createNewFile(self._new_path(self._path, name))

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._files.delete(self._path, True)
