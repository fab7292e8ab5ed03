"""Crash-safe table writes: stage the data, write a commit marker, then move the files into place.

Each table has one staging directory, which every write overwrites. An abandoned write is therefore
cleaned up by the next one, and a completed write leaves no staged data behind.

A table's generation ID changes when the table is replaced. Appends and rewrites preserve it.
"""

import logging
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame

from spinlake.storage.lake import Lake, Table

_log = logging.getLogger(__name__)

# Marker file prefixes. The first two mark a staged write as committed; the last lives in the table.
_LOAD = "_LOAD_"
_REWRITE = "_REWRITE_"
_GENERATION = "_GENERATION_"


class StaleLoad(RuntimeError):
    """A load was committed before its table was replaced, so its rows may no longer be present."""


class Staging:
    """Manages a table's staging directory and the commit records of its loads."""

    def __init__(self, lake: Lake, table: Table):
        self._lake = lake
        self._table = table
        self._files = lake.files
        self.folder = f"{lake.root}/_staging/{quote(table.name, safe='')}"
        self._receipts = f"{lake.root}/_loads/{quote(table.name, safe='')}"

    def is_done(self, load: str) -> bool:
        """Complete any pending commit, then return whether the load is in the table."""
        self.recover()
        commit_records = self._files.names(self._receipt_folder(quote(load, safe="")))
        if (
            commit_records
            and self._marker(self._lake.path(self._table), _GENERATION)
            not in commit_records
        ):
            raise StaleLoad(
                f"{load!r} was added to {self._table.name} before the table was replaced; "
                "if the new table lacks its rows, offer them under another name"
            )
        return bool(commit_records)

    def is_sealed(self) -> bool:
        """Return whether a commit is in progress or was interrupted."""
        names = self._files.names(self.folder)
        return any(name.startswith((_LOAD, _REWRITE, _GENERATION)) for name in names)

    def is_rewriting(self) -> bool:
        """Return whether a rewrite is being committed, in which case the table may lack rows."""
        return any(
            self._marker(self.folder, prefix) for prefix in (_REWRITE, _GENERATION)
        )

    def holds_rows(self) -> bool:
        """Return whether an interrupted write left staged data, including partial output."""
        has_partial_output = self._files.exists(f"{self.folder}/_temporary")
        return has_partial_output or any(self._files.data_files(self.folder))

    def stage(self, rows: DataFrame) -> None:
        """Write rows to the staging directory, where they are not visible to readers."""
        self.recover()
        self._lake.write_to(self._table, self.folder, rows)

    def commit(self, load: str) -> None:
        """Append the staged rows to the table under the given load ID."""
        self._files.touch(f"{self.folder}/{_LOAD}{quote(load, safe='')}")
        self.recover()

    def commit_rewrite(self) -> None:
        """Overwrite the table with the staged rows."""
        self._files.touch(f"{self.folder}/{_REWRITE}{self._generation()}")
        self.recover()

    def recover(self) -> None:
        """Complete any pending commit. Each step records its progress by renaming the marker."""
        fs = self._files
        table_path = self._lake.path(self._table)
        if generation := self._marker(self.folder, _REWRITE):
            self._lake.replace(self._table, self._lake.empty(self._table))
            marker_path = f"{self.folder}/{_REWRITE}{generation}"
            fs.move(marker_path, f"{self.folder}/{_GENERATION}{generation}")
        if generation := self._marker(self.folder, _GENERATION):
            self._move_in(
                _GENERATION + generation, f"{table_path}/{_GENERATION}{generation}"
            )
        elif (load := self._marker(self.folder, _LOAD)) is not None:
            self._move_in(
                _LOAD + load, f"{self._receipt_folder(load)}/{self._generation()}"
            )
            _log.info("added %s to %s", load, table_path)

    def _move_in(self, marker_name: str, commit_record_path: str) -> None:
        self._files.move_into(self.folder, self._lake.path(self._table))
        self._lake.mark_finished(self._table)
        self._files.move(f"{self.folder}/{marker_name}", commit_record_path)

    def _generation(self) -> str:
        table_path = self._lake.path(self._table)
        if not (generation := self._marker(table_path, _GENERATION)):
            generation = uuid.uuid4().hex
            self._files.touch(f"{table_path}/{_GENERATION}{generation}")
        return generation

    def _receipt_folder(self, escaped_load: str) -> str:
        return f"{self._receipts}/load-{escaped_load}"

    def _marker(self, directory: str, prefix: str) -> str | None:
        names = self._files.matches(directory, f"{prefix}*")
        return names[0].removeprefix(prefix) if names else None


def append_once(lake: Lake, table: Table, load: str, rows: DataFrame) -> None:
    """Append rows idempotently, skipping the write if this load ID is already committed.

    Spark's append mode duplicates rows if a job fails during or after its commit and is retried.
    """
    staging = Staging(lake, table)
    if not staging.is_done(load):
        staging.stage(rows)
        staging.commit(load)


def rewrite_table(lake: Lake, table: Table, rows: DataFrame) -> None:
    """Overwrite a table with rows derived from it. Call `Staging.recover` before reading it."""
    staging = Staging(lake, table)
    staging.stage(rows)
    staging.commit_rewrite()
