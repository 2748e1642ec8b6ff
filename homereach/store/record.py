"""Crash-safe storage for a small JSON record."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from homereach import files


@dataclass(frozen=True)
class DoubleBufferedRecord:
    """A record that alternates writes between two files and reads the latest complete version."""

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest content, or an empty dict if the record has not been written yet."""
        return self._newest()[1]

    def write(self, content: dict) -> None:
        """Overwrite the record. Not safe for concurrent writers."""
        version = self._newest()[0] + 1
        files.write_text(
            self.spark, self._path(version), json.dumps([version, content]) + "\n"
        )

    def _newest(self) -> list:
        texts = (files.read_text(self.spark, self._path(slot)) for slot in (0, 1))
        return max(
            (json.loads(text) for text in texts if text.endswith("\n")), default=[0, {}]
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/_record-{version % 2}.json"
