"""Table manifests: small JSON records that log each run against a table."""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage.folder import Folder

_HISTORY_SCHEMA = (
    "dataset string, version int, batch_no int, action string, data_path string, execution_time timestamp, "
    "schema_json string, drifted_columns array<string>, total_columns_written int, "
    "total_rows_written bigint, rows_added bigint, data_written boolean, note string"
)


@dataclass(frozen=True)
class Manifest:
    """The state of a table after one run.

    Attributes:
        version: The manifest's sequence number in the table's log.
        data_version: The last version that changed the table's rows.
        source_version: The last processed version of the upstream table.
        action: ``overwrite``, ``append``, ``append_evolve``, ``rewrite``, ``recover`` or ``skip``.
        generation: The generation number of the folder at ``data_path``, which receives appends.
        kept_partitions: Maps each earlier generation to the partitions that are still read from its folder.
        data_paths: The folders that hold exactly the table's rows: ``data_path`` plus those of ``kept_partitions``.
        note: The reason for the run, if it was not a regular load.
        total_rows_written: The table's total row count, including rows from earlier runs.
        data_written: False in the pending manifest that a run logs before it starts writing.
    """

    dataset: str
    partition_by: list[str]
    version: int = 0
    data_version: int = 0
    source_version: int = 0
    batch_no: int | None = None
    action: str = "skip"
    generation: int = 0
    kept_partitions: dict[str, list[str]] = field(default_factory=dict)
    data_path: str = ""
    data_paths: list[str] = field(default_factory=list)
    note: str | None = None
    schema_json: str = StructType().json()
    drifted_columns: list[str] = field(default_factory=list)
    total_columns_written: int = 0
    total_rows_written: int = 0
    rows_added: int = 0
    execution_time: str = ""
    data_written: bool = False

    @property
    def schema(self) -> StructType:
        """The registered schema used to read the table."""
        return StructType.fromJson(json.loads(self.schema_json))


class ManifestLog:
    """An append-only log of manifests, stored as one file per version. Version numbers are contiguous."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._recent: list[Manifest] = []

    @property
    def next_version(self) -> int:
        """The version after the latest one seen by :meth:`recent` or :meth:`add`."""
        return self._recent[-1].version + 1 if self._recent else 1

    def recent(self) -> list[Manifest]:
        """Return the latest committed manifest, if any, followed by any later pending manifests."""
        new_manifests: list[Manifest] = []
        for version in range(self._newest_version(), self.next_version - 1, -1):
            new_manifests.append(
                Manifest(**json.loads(self._folder.read_text(_file_name(version))))
            )
            if new_manifests[-1].data_written:
                break
        for manifest in reversed(new_manifests):
            self._remember(manifest)
        return self._recent

    def add(self, manifest: Manifest) -> Manifest:
        """Append ``manifest`` as the next version. Fails if a concurrent writer has already written that version."""
        versioned = dataclasses.replace(manifest, version=self.next_version)
        self._folder.create_text(
            _file_name(versioned.version), json.dumps(dataclasses.asdict(versioned))
        )
        self._remember(versioned)
        return versioned

    def history(self) -> DataFrame:
        """Return one row per committed run."""
        return self._spark.read.json(
            self._folder.uri, schema=_HISTORY_SCHEMA, mode="FAILFAST"
        ).filter("data_written")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, as a stream writes too many manifests to list per batch."""
        latest_version, step = self.next_version - 1, 1
        while step:
            if self._folder.has(_file_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def _remember(self, manifest: Manifest) -> None:
        self._recent = (
            [manifest] if manifest.data_written else [*self._recent, manifest]
        )


def _file_name(version: int) -> str:
    return f"{version:08d}.json"
