"""Which stored files make up a table: a list of small JSON files, of which the newest counts.

Data files are written first, under names that nothing refers to. Then one new manifest names
them, in one atomic step. A job that stops in between leaves only files that nobody reads, and
readers always see one complete state.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from exposure_engine.session import FileSystem

_SUFFIX = ".json"


class Manifest:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder.rstrip("/")
        self._fs = FileSystem(spark)

    def _newest(self) -> int:
        numbers = [int(name[: -len(_SUFFIX)]) for name in self._fs.list_files(self.folder) if name[: -len(_SUFFIX)].isdigit() and name.endswith(_SUFFIX)]
        return max(numbers, default=0)

    def _read(self, number: int) -> dict:
        return json.loads(self._fs.read_text(f"{self.folder}/{number}{_SUFFIX}")) if number else {}

    def read(self) -> dict:
        """The current content; empty before the first change."""
        return self._read(self._newest())

    def change(self, edit: Callable[[dict], dict]) -> dict:
        """Replace the content by edit(content). If another writer comes first, edit is applied to its content."""
        while True:
            number = self._newest()
            content = edit(self._read(number))
            if self._fs.write_new(f"{self.folder}/{number + 1}{_SUFFIX}", json.dumps(content)):
                return content
