"""Track processed files so that jobs can read a folder incrementally."""

import re

from pyspark.sql import functions as F

from tillhouse.sources.folders import Folder


class FileTracker:
    """Finds files under `source` that are new or modified since last recorded in `progress_dir`.

    Detection ignores file contents and row timestamps, so late-arriving files are picked up too.
    """

    def __init__(self, source: str, progress_dir: Folder):
        self._notes = progress_dir
        files = progress_dir.spark.read.format("binaryFile").load(
            source, recursiveFileLookup="true"
        )
        # Collect only the file listing, which Spark already holds on the driver for every scan.
        listing = files.select(
            "path", "length", F.unix_millis("modificationTime")
        ).collect()
        processed = {
            tuple(file)
            for name in progress_dir.notes()
            for file in progress_dir.read_note(name)["files"]
        }
        self._new = sorted(set(map(tuple, listing)) - processed)

    @property
    def paths(self) -> list[str]:
        """Paths of the new files, escaped so that Spark doesn't treat them as glob patterns."""
        return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path, _, _ in self._new]

    def note(self) -> None:
        """Mark the new files as processed."""
        if self._new:
            self._notes.write_note(
                f"{len(self._notes.notes()):09d}", {"files": self._new}
            )
