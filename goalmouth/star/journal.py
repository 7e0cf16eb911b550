"""A write-ahead log for changes that span multiple tables.

Parquet has no transactions, so a job stages all of its output in a journal entry before modifying
any table. If the job fails partway through, the next job replays the entry without needing the
original input.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from goalmouth.session import run_concurrently
from goalmouth.sources.filesystem import Folder, OwnedFolder
from goalmouth.sources.tables import COMPRESSED_PARQUET_OPTIONS

_MANIFEST_FILE = "manifest.json"
_FINISHED_MARKER = "finished"


@dataclass(frozen=True)
class JournalEntry:
    """A fully staged change: its action, rows per table and affected kickoff months."""

    action: str
    tables: Mapping[str, DataFrame]
    months: Sequence[str]


class Journal:
    """A directory of journal entries. Concurrent writers to the same table are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @contextmanager
    def record(
        self, action: str, tables: Mapping[str, DataFrame], months: Sequence[str] = ()
    ) -> Iterator[JournalEntry]:
        """Stage an entry for the ``with`` block to apply. It stays pending if the block raises."""
        folder = OwnedFolder(self.spark, self.path, "-".join([action, *tables]))
        writes = [
            partial(
                rows.write.options(**COMPRESSED_PARQUET_OPTIONS).parquet,
                f"{folder.path}/{name}",
            )
            for name, rows in tables.items()
        ]
        try:
            run_concurrently(self.spark, writes)
        except Exception:
            folder.remove()
            raise
        schemas = {name: rows.schema.jsonValue() for name, rows in tables.items()}
        manifest = {"action": action, "schemas": schemas, "months": list(months)}
        folder.write_note(_MANIFEST_FILE, json.dumps(manifest))
        yield self._read(folder)
        folder.write_note(_FINISHED_MARKER)
        folder.remove()

    def unfinished(self, tables: Collection[str]) -> Iterator[JournalEntry]:
        """Yield pending entries for any of ``tables``, marking each finished as iteration resumes.

        Entries without a manifest never modified the tables and are skipped.
        """
        for name in Folder(self.spark, self.path).names():
            folder = Folder(self.spark, f"{self.path}/{name}")
            affects_tables = any(table in tables for table in name.split("-"))
            if (
                affects_tables
                and folder.has(_MANIFEST_FILE)
                and not folder.has(_FINISHED_MARKER)
            ):
                yield self._read(folder)
                folder.write_note(_FINISHED_MARKER)

    def _read(self, folder: Folder) -> JournalEntry:
        manifest = json.loads(folder.read_note(_MANIFEST_FILE))
        tables = {
            name: self.spark.read.schema(StructType.fromJson(s)).parquet(
                f"{folder.path}/{name}"
            )
            for name, s in manifest["schemas"].items()
        }
        return JournalEntry(manifest["action"], tables, manifest["months"])
