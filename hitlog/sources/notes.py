"""Small notes kept beside a table that say which of its folders count.

A note is a JSON object in a file of its own, and the newest one holds. Writing
one makes all its changes visible in a single step: several small folders can be
replaced by a merged one, or a whole set of result tables by the next, while
others read. Readers take the newest note first and then read the folders it
names, which therefore stay for a while after they were replaced.

Each name has notes of its own, with one writer at a time: several streams that
write to one table each keep theirs. The files go through Hadoop's file system
interface, so they can lie wherever the table does.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession

NOTES_FOLDER = "_notes"  # Spark's readers pass over names that begin with an underscore
KEPT_NOTES = 10
KEEP_SECONDS = 3600.0  # how long replaced folders stay for readers that began before


class Notes:
    """The notes called ``name`` of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, name: str = "current") -> None:
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.folder = f"{path.rstrip('/')}/{NOTES_FOLDER}/{name}"
        self.files = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.written: list[str] = []
        self.replaced: list[tuple[float, list[str]]] = []

    def numbers(self) -> list[int]:
        folder = self.path(self.folder)
        if not self.files.exists(folder):
            return []
        names = [entry.getPath().getName() for entry in self.files.listStatus(folder)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def newest(self) -> dict:
        """The content of the newest note, empty if there is none."""
        numbers = self.numbers()
        if not numbers:
            return {}
        stream = self.files.open(self.path(f"{self.folder}/{numbers[-1]:012d}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, content: dict) -> None:
        """Put ``content`` in force; of the notes written before by this object, the last few are kept."""
        draft = self.path(f"{self.folder}/{uuid.uuid4().hex}.draft")
        stream = self.files.create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        target = f"{self.folder}/{max(self.numbers(), default=0) + 1:012d}.json"
        if self.files.exists(self.path(target)) or not self.files.rename(draft, self.path(target)):
            raise RuntimeError(f"another writer was faster: {target}")
        self.written.append(target)
        while len(self.written) > KEPT_NOTES:
            self.files.delete(self.path(self.written.pop(0)), False)

    def replace(self, folders: list[str], keep_seconds: float = KEEP_SECONDS) -> None:
        """Delete folders that the caller itself wrote in this run and that no note names any more, in a while."""
        now = time.monotonic()
        self.replaced.append((now + keep_seconds, folders))
        while self.replaced and self.replaced[0][0] <= now:
            for folder in self.replaced.pop(0)[1]:
                self.files.delete(self.path(folder), True)


def newest_notes(spark: SparkSession, path: str) -> list[dict]:
    """The newest note of every name beside the table at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{NOTES_FOLDER}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return [Notes(spark, path, name).newest() for name in names]
