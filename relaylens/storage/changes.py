"""Crash-recoverable, exactly-once file changes for a partitioned table.

A change is staged in a numbered directory under ``_changes``, hidden from readers, and committed
with a single marker file. After the commit only file moves remain, so any later writer can complete
an interrupted change. Files are never deleted: replaced files are kept in the change's ``old`` directory.
"""

import re
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrameWriter

from relaylens.storage.files import Folder


class ChangeLog:
    """Commit log for a table directory. Supports one writer at a time."""

    def __init__(self, table: Folder) -> None:
        self._table, self._log = table, table / "_changes"

    def has(self, label: str) -> bool:
        """Return whether a change with this label has been committed."""
        attempts = (
            name for name in self._log.names() if name.partition("-")[2] == label
        )
        return any(self._log.holds(f"{name}/committed") for name in attempts)

    def make(
        self,
        label: str,
        writer: DataFrameWriter | None,
        replaced_paths: Collection[str] = (),
    ) -> None:
        """Add the output of ``writer`` and, once it is fully written, archive the relative ``replaced_paths``.

        ``writer`` may partition by extra columns to split files. The table omits those columns and their directories.
        """
        self.finish()
        sequence_number = (
            max((int(name.partition("-")[0]) for name in self._log.names()), default=0)
            + 1
        )
        change_dir = self._log / f"{sequence_number:012d}-{label}"
        change_dir.write_lines("replaces", replaced_paths)
        if writer:
            writer.parquet(f"{change_dir.path}/new")
        change_dir.mark("committed")
        self.finish()

    def finish(self) -> None:
        """Complete the latest change if it was committed but not fully applied."""
        change_id = max(self._log.names(), default=None)
        if (
            not change_id
            or not self._log.holds(f"{change_id}/committed")
            or self._log.holds(f"{change_id}/finished")
        ):
            return
        change_dir = self._log / change_id
        archive_dir = change_dir / "old"
        staging_dir = change_dir / "new"
        for path in filter(self._table.holds, change_dir.read_lines("replaces")):
            self._table.move(path, archive_dir)
        for partition in (name for name in staging_dir.names() if "=" in name):
            for path in _list_data_files(staging_dir / partition):
                staging_dir.move(
                    f"{partition}/{path}",
                    self._table,
                    f"{partition}/{change_id}.{re.sub('[=/]', '-', path)}",
                )
        change_dir.mark("finished")


def _list_data_files(folder: Folder) -> Iterator[str]:
    """Yield the relative paths of the data files in ``folder`` and its partition subdirectories."""
    for name in folder.names():
        if "=" in name:
            yield from (f"{name}/{path}" for path in _list_data_files(folder / name))
        elif not name.startswith(("_", ".")):
            yield name


def parse_change_id(file_name: str) -> str:
    """Return the sequence number and label of the change that added a file. Labels must not contain dots."""
    return file_name.partition(".")[0]
