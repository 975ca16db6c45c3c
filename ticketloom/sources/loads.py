"""A journal that tracks the numbered loads of an incremental ingestion job."""

import json
from typing import NamedTuple

from ticketloom.sources.folders import Folder


class Load(NamedTuple):
    """A load, numbered from 1. Rows loaded up to ``history_until`` precede all numbered loads."""

    number: int
    history_until: str | None = None


class LoadJournal:
    """Records each load before its first row is read, and keeps it open until after its last.

    A job interrupted at any point therefore resumes the same load with the same cutoff.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def latest(self) -> Load | None:
        """Return the most recently started load, finished or not, or None if there is none."""
        file_name = next(self._folder.children("*.json"), None)
        return (
            None
            if file_name is None
            else Load(**json.loads(self._folder.read_text(file_name)))
        )

    def begin(self, history_until: str | None = None) -> Load:
        """Resume the unfinished load if there is one; otherwise start a new load."""
        latest = self.latest()
        if latest is not None and not self._folder.has(f"{latest.number:08d}.finished"):
            return latest
        load = Load(latest.number + 1 if latest else 1, history_until)
        self._folder.write_text(f"{load.number:08d}.json", json.dumps(load._asdict()))
        return load

    def finish(self, load: Load) -> None:
        """Mark the load as finished. Data that arrives later belongs to the next load."""
        self._folder.write_text(f"{load.number:08d}.finished", "")
