"""Crash-safe commit protocol for a table's files.

New files are first written to a staging directory inside the table, which readers ignore. The
writer then acquires the table lock, writes a manifest of the files to add and remove, and moves
them. A failed move is rolled back. If the writer is killed instead, the next job to open the table
completes the moves in the manifest.

Removed files are deleted only if this run wrote them. All others are retained under ``_retired``,
so data lost to an accidental overwrite or a wrong retention period can be restored.
"""

from __future__ import annotations

import json
import posixpath
import random
import threading
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

from millrace.sources.files import StoragePath

STAGING_DIR = "_staging"
RETIRED_DIR = "_retired"
LOCK_NAME = "claim"
MANIFEST_FILE = "moves.json"
# Retired directory names are prefixed with their retirement time, in UTC.
RETIRED_AT_FORMAT = "%Y%m%dT%H%M%S"
# Another job's commit is considered abandoned after this long without progress.
ABANDONED_SECONDS = 30
POLL_SECONDS = 0.2
# Object stores implement rename as a copy, so moves are I/O-bound.
MAX_CONCURRENT_MOVES = 16

Move = tuple[StoragePath, StoragePath]


class ConcurrentChangeError(RuntimeError):
    """A concurrent writer modified the files that a change was based on. No files were moved."""


@dataclass
class StagedChange:
    """A set of file additions and removals staged for commit.

    Attributes:
        outgoing: The files and top-level directories to remove from the table.
        consulted: For a keyed write, the files scanned for existing keys. The commit is rejected
            if an affected partition contains any other file.
    """

    folder: StoragePath
    outgoing: list[str] = field(default_factory=list)
    consulted: set[str] | None = None

    @property
    def incoming(self) -> StoragePath:
        """The directory for new files, which must follow the table's partition layout."""
        return self.folder / "in"

    @property
    def removed(self) -> StoragePath:
        return self.folder / "out"

    @property
    def claim(self) -> StoragePath:
        return self.folder / LOCK_NAME

    @property
    def note(self) -> StoragePath:
        return self.folder / MANIFEST_FILE


class StagedFolder:
    """A directory of Parquet files with ``depth`` levels of partitioning.

    Retired files are timestamped with ``run_time``, which defaults to the current time.
    """

    def __init__(self, root: StoragePath, depth: int, run_time: datetime | None = None):
        self.root = root
        self._run_time = run_time
        self._file_pattern = "*=*/" * depth + "[^_.]*"
        self._own_files: set[str] = set()
        self._lock = threading.RLock()

    def files(self) -> list[str]:
        return self.root.glob(self._file_pattern)

    def files_in(self, partitions: Collection[str]) -> set[str]:
        """Return the files in ``partitions`` without listing the whole table."""
        if not partitions:
            return set()
        top_levels = ",".join(set(map(_top_level, partitions)))
        candidates = self.root.glob(
            self._file_pattern.replace("*=*", f"{{{top_levels}}}", 1)
        )
        return {file for file in candidates if posixpath.dirname(file) in partitions}

    def retirements(self) -> list[tuple[datetime, StagedChange]]:
        """Return (retirement time, change) for each change whose removed files are retained."""
        retired_dirs = [
            self.root / entry for entry in self.root.glob(f"{RETIRED_DIR}/*-*")
        ]
        return [
            (
                datetime.strptime(path.name.partition("-")[0], RETIRED_AT_FORMAT),
                StagedChange(path),
            )
            for path in retired_dirs
        ]

    @contextmanager
    def change(self, *, whole_folders: bool = False) -> Iterator[StagedChange]:
        """Stage a change in the ``with`` block and commit it if the block succeeds.

        With ``whole_folders``, each new top-level directory is moved as a unit, so any existing
        directory of the same name must be listed in ``outgoing``.
        """
        self.settle()
        change = StagedChange(self.root / STAGING_DIR / uuid.uuid4().hex)
        try:
            yield change
            with self._lock:
                self._commit(change, whole_folders)
        except Exception:
            if not change.note.exists():
                change.folder.delete()
            raise

    def settle(self) -> None:
        """Wait for other jobs' in-progress commits and recover any that were abandoned."""
        with self._lock:
            for change in self._claimants():
                if not self._is_abandoned(change):
                    continue
                if change.note.exists():
                    manifest = json.loads(change.note.read_text())
                    already_removed = set(change.removed.glob("*"))
                    change.outgoing = [
                        name
                        for name in manifest["out"]
                        if _flatten_path(name) not in already_removed
                    ]
                    incoming = [
                        name
                        for name in manifest["in"]
                        if (change.incoming / name).exists()
                    ]
                    self._move(change, incoming, done=[])
                self._retire(change)

    def _commit(self, change: StagedChange, whole_folders: bool) -> None:
        new_files = change.incoming.glob(self._file_pattern)
        incoming = (
            sorted(set(map(_top_level, new_files))) if whole_folders else new_files
        )
        self._take_turn(change)
        outgoing_files = self._files_among(change.outgoing)
        if change.consulted is not None:
            current_files = self.files_in(
                {posixpath.dirname(file) for file in [*new_files, *outgoing_files]}
            )
            if not outgoing_files <= current_files <= change.consulted:
                raise ConcurrentChangeError(
                    f"another job has just written to {self.root}"
                )
        change.note.write_text(json.dumps({"in": incoming, "out": change.outgoing}))
        self._move_or_undo(change, incoming)
        if outgoing_files <= self._own_files:
            change.note.delete()
            change.folder.delete()
        else:
            self._retire(change)
        self._own_files = (self._own_files - outgoing_files) | set(new_files)

    def _take_turn(self, change: StagedChange) -> None:
        """Acquire the table lock. If two writers race, at least one detects the other."""
        change.claim.make_folder()
        while len(self._claimants()) > 1:
            change.claim.delete()
            time.sleep(random.uniform(0, POLL_SECONDS))
            self.settle()
            change.claim.make_folder()

    def _claimants(self) -> list[StagedChange]:
        markers = self.root.glob(f"{STAGING_DIR}/*/{{{LOCK_NAME},{MANIFEST_FILE}}}")
        return [
            StagedChange(self.root / path)
            for path in set(map(posixpath.dirname, markers))
        ]

    def _move_or_undo(self, change: StagedChange, incoming: Sequence[str]) -> None:
        completed_moves: list[Move] = []
        try:
            self._move(change, incoming, completed_moves)
        except Exception:
            for source, target in reversed(completed_moves):
                target.rename(source)
            # A rename can take effect and still raise. If so, keep the manifest for later recovery.
            all_restored = all((change.incoming / name).exists() for name in incoming)
            if all_restored and not change.removed.glob("*"):
                change.note.delete()
            raise

    def _move(
        self, change: StagedChange, incoming: Sequence[str], done: list[Move]
    ) -> None:
        """Move entries concurrently, removals last, and record each completed move in ``done``."""
        replaced = set(change.outgoing) & set(incoming)

        def move(source: StoragePath, target: StoragePath) -> None:
            source.rename(target)
            done.append((source, target))

        def remove_entry(name: str) -> None:
            move(self.root / name, change.removed / _flatten_path(name))

        def add_entry(name: str) -> None:
            if name in replaced:
                remove_entry(name)
            move(change.incoming / name, self.root / name)

        target_dirs = [
            self.root / path for path in set(map(posixpath.dirname, incoming))
        ]
        if change.outgoing:
            target_dirs.append(change.removed)
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(StoragePath.make_folder, target_dirs))
            list(pool.map(add_entry, incoming))
            list(pool.map(remove_entry, set(change.outgoing) - replaced))

    def _retire(self, change: StagedChange) -> None:
        now = self._run_time or datetime.now(UTC)
        (self.root / RETIRED_DIR).make_folder()
        change.folder.rename(
            self.root / RETIRED_DIR / f"{now:{RETIRED_AT_FORMAT}}-{change.folder.name}"
        )

    def _is_abandoned(self, change: StagedChange) -> bool:
        """Poll a change until it finishes (False) or stalls for `ABANDONED_SECONDS` (True)."""
        last_state = None
        last_progress_at = time.monotonic()
        while change.claim.exists() or change.note.exists():
            state = change.incoming.glob(self._file_pattern), change.removed.glob("*")
            if state != last_state:
                last_state = state
                last_progress_at = time.monotonic()
            elif time.monotonic() - last_progress_at >= ABANDONED_SECONDS:
                return True
            time.sleep(POLL_SECONDS)
        return False

    def _files_among(self, entries: Sequence[str]) -> set[str]:
        """Expand a list of files and top-level directories into individual data files."""
        files = {entry for entry in entries if entry.endswith(".parquet")}
        if directories := set(entries) - files:
            files |= {file for file in self.files() if _top_level(file) in directories}
        return files


def _top_level(entry: str) -> str:
    return entry.partition("/")[0]


def _flatten_path(entry: str) -> str:
    """URL-encode a table-relative path as a single file name."""
    return quote(entry, safe="=")
