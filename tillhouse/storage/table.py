"""A partitioned Parquet table versioned by manifests.

::

    <root>/data/generation=1/order_year=2018/order_month=3/order_day=5/load-00000001-....parquet
    <root>/manifests/00000001.json     pending: recorded before the data write, with data_written false
    <root>/manifests/00000002.json     committed: recorded after the data write

Appends go to the current generation's directory. Overwrites go to a new directory and take effect on commit, so a
job can rewrite the table it is reading and can be interrupted at any point without data loss. The manifest's
``data_paths`` give any Parquet reader exactly the table's rows. A :class:`Table` can delete obsolete files that it
wrote itself, and lists those from other runs for a retention job. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.columns import quoted, sql_text
from tillhouse.functions.keys import with_packed_keys
from tillhouse.session import SMALL_SPLIT_SETTINGS, scoped_settings
from tillhouse.storage.files import list_files
from tillhouse.storage.folder import Folder
from tillhouse.storage.manifest import Manifest, ManifestLog
from tillhouse.storage.schemas import drifted_columns, merge_schemas
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

Derivation = Callable[[DataFrame], DataFrame]

GENERATION = "generation"
_FILE_PREFIX = "load-"
_PARENT_SQL = "regexp_replace(path, '/[^/]*$', '')"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The columns of Spark's binary file source.
_FILE_FIELDS = (
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
)

# Partitions that average fewer rows or more small files than these limits are compacted by a shuffle on rewrite.
_MIN_ROWS_IN_PLACE = 1_000
_MAX_SMALL_FILES = 8
_SMALL_FILE_ROWS = 50_000

WRITE_SETTINGS = {
    **SMALL_SPLIT_SETTINGS,
    # Hex keys dominate table size, and unlike Spark's default codec, zstd compresses them by half.
    "spark.sql.parquet.compression.codec": "zstd",
    # Otherwise shuffle files from every write in a run accumulate until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default timestamp encoding has no statistics, which prevents row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parsing and keying a wide record generates a method too large to JIT-compile, so limit the method size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_PARTITIONED_WRITE_SETTINGS = {
    **WRITE_SETTINGS,
    # Adaptive query execution splits skewed partitions across multiple write tasks.
    "spark.sql.adaptive.enabled": "true",
    # A small load can still write to hundreds of directories, so avoid coalescing its tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}
# On a mounted file system Hadoop would write a checksum file for every data file, doubling the files to create,
# move and open. Parquet pages have their own checksums, which are verified on read.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {
    "parquet.page.verify-checksum.enabled": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


class Table:
    """A Parquet table at ``root``.

    Args:
        partition_by: Partition columns for a new table; an existing table keeps its partitioning.
        on_written: Called with the table name after the data is written and before the manifest is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.name = root.rstrip("/").rpartition("/")[2]
        self._data = Folder(spark, f"{root}/data")
        self.data_uri = self._data.uri
        self._manifests = ManifestLog(spark, f"{root}/manifests")
        self._blank = Manifest(self.name, list(partition_by))
        self._on_written = on_written
        self._scans: dict[tuple[int, int], DataFrame] = {}

    def manifest(self) -> Manifest:
        """Return the latest committed manifest, or an empty version 0 manifest if there is none."""
        return next(
            (run for run in self._manifests.recent() if run.data_written), self._blank
        )

    def exists(self) -> bool:
        """Return whether any run has committed. Only manifests are checked, so unreadable data remains an error."""
        return self.manifest().version > 0

    def history(self) -> DataFrame:
        """Return one row per committed run."""
        return self._manifests.history()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table with its registered schema, optionally filtered to the given partitions."""
        manifest = self._required_manifest()
        cache_key = (manifest.generation, manifest.data_version)
        if cache_key not in self._scans:
            self._scans = {
                cache_key: self._scan(manifest, "parquet", manifest.schema).drop(
                    GENERATION
                )
            }
        df = self._scans[cache_key]
        return df if partitions is None else df.filter(self.in_partitions(partitions))

    def read_since(self, version: int) -> DataFrame:
        """Read the rows committed after ``version``, pruning files by name. The result may include extra rows."""
        file_name = F.col("_metadata.file_name")
        in_range = (file_name >= _file_prefix(version + 1)) & (
            file_name < _file_prefix(self.manifest().version + 1)
        )
        return self.read().filter(in_range | ~file_name.startswith(_FILE_PREFIX))

    def files(self) -> DataFrame:
        """Return each data file's ``path``, ``length`` in bytes, partition columns and generation."""
        manifest = self._required_manifest()
        schema = StructType(
            [*_FILE_FIELDS, *(manifest.schema[name] for name in manifest.partition_by)]
        )
        files_df = self._scan(manifest, "binaryFile", schema).drop(
            "modificationTime", "content"
        )
        # With no partition directories, Spark would look for the partition columns inside the files.
        return files_df if manifest.total_rows_written else files_df.limit(0)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition labels in ``df``. Partitions are daily or coarser, so the list is small."""
        return [
            row[0]
            for row in df.selectExpr(_partition_label_sql(self.manifest()))
            .distinct()
            .collect()
        ]

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the given partition labels that Spark can use for partition pruning."""
        return F.expr(_in_list_sql(_partition_label_sql(self.manifest()), partitions))

    def scan(
        self, paths: Sequence[str], schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read all data, live or obsolete, in the given table directories, including its ``generation``."""
        # Cap listing parallelism; given many paths, Spark defaults to one task per path.
        num_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        with scoped_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks},
        ):
            df = self.spark.read.load(
                list(paths),
                format=file_format,
                schema=StructType([*schema, StructField(GENERATION, IntegerType())]),
                basePath=self.data_uri,
                **_READ_OPTIONS,
            )
        return df.selectExpr(*map(quoted, schema.names), GENERATION)

    def partition_folders(self) -> dict[str, str]:
        """Map each partition label to its current directory."""
        manifest = self._required_manifest()
        by_generation = self._held_partitions(manifest) if manifest.partition_by else {}
        return {
            label: self._folder_of(gen, manifest, label)
            for gen, labels in by_generation.items()
            for label in labels
        }

    def unneeded_files(self) -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of data files that were superseded or orphaned by a failed write."""
        manifest = self._required_manifest()
        files_df = list_files(self.spark, self.data_uri).filter(
            F.col("path").endswith(".parquet")
        )
        files_df = files_df.select(
            F.concat(F.lit(f"{self.data_uri}/"), "path").alias("path"), "size_bytes"
        )
        is_current = F.col("path").startswith(f"{manifest.data_path}/")
        is_staged = F.col("path").startswith(f"{manifest.data_path}/_temporary/")
        is_retained = F.expr(_in_list_sql(_PARENT_SQL, self._live_paths(manifest)))
        return files_df.filter(is_staged | ~(is_current | is_retained))

    def release_files(self) -> DataFrame:
        """Delete and return the :meth:`unneeded_files` in directories created by this instance.

        Live files are untouched, so this is safe to interrupt. DataFrames read before the last change become invalid.
        """
        rel_dir_sql = f"substr({_PARENT_SQL}, {len(self.data_uri) + 2})"
        owned_df = materialize(
            self.unneeded_files().filter(
                _in_list_sql(f"substring_index({rel_dir_sql}, '/', 1)", self._data.made)
            )
        )
        self.release_generations()
        in_use_sql = _in_list_sql("substring_index(folder, '/', 1)", self._data.made)
        for row in (
            owned_df.selectExpr(f"{rel_dir_sql} AS folder")
            .filter(in_use_sql)
            .distinct()
            .collect()
        ):
            self._data.remove(row.folder)
        return owned_df

    def release_generations(self) -> None:
        """Delete unreferenced generations this instance created. Unlike :meth:`release_files`, needs no file listing."""
        manifest = self.manifest()
        live_dirs = {
            f"{GENERATION}={gen}"
            for gen in (*manifest.kept_partitions, manifest.generation)
        }
        for name in self._data.made - live_dirs:
            self._data.remove(name)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition columns to reduce the file count, letting Spark split skewed partitions."""
        partition_by = self.manifest().partition_by
        return (
            with_packed_keys(
                df, lambda packed_df: packed_df.hint("rebalance", *partition_by)
            )
            if partition_by
            else df
        )

    def replace(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        source_version: int = 0,
        note: str | None = None,
        arranged: bool = False,
    ) -> Manifest:
        """Overwrite the table with ``df``. See :meth:`append` for ``arranged``."""
        df = df if arranged else self.balanced(df)
        return self._overwrite(
            df, batch_no=batch_no, source_version=source_version, note=note
        )

    def append(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        source_version: int = 0,
        derive: Derivation | None = None,
        arranged: bool = False,
    ) -> Manifest:
        """Append ``df``. The first run replaces any uncommitted data; later runs merge new columns into the schema.

        Args:
            derive: Adds derived columns after rebalancing, so they are never shuffled.
            arranged: Whether ``df`` is already clustered by partition and can be written without a shuffle.
        """
        df = df if arranged else self.balanced(df)
        df = derive(df) if derive else df
        if not self.exists():
            return self._overwrite(df, batch_no=batch_no, source_version=source_version)
        previous = self.recover()
        schema = merge_schemas(previous.schema, df.schema)
        drift = drifted_columns(previous.schema, schema)
        noop_run = self._next_run(
            batch_no=batch_no, source_version=source_version, action="skip"
        )
        run = replace(
            noop_run,
            action="append_evolve" if drift else "append",
            data_version=noop_run.version,
            schema_json=schema.json(),
            drifted_columns=drift,
        )
        written_count = self._write(df, run)
        return self._commit(
            run if written_count else noop_run,
            previous.total_rows_written + written_count,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch_no: int | None = None,
        note: str | None = None,
        source_version: int = 0,
        in_place: DataFrame | None = None,
    ) -> Manifest:
        """Overwrite the given partitions with ``df``, leaving files in other partitions untouched.

        A listed partition with no rows in ``df`` is dropped from the table.

        Args:
            in_place: Additional rows that are already clustered by partition, such as existing rows to retain.
                In a large rewrite they are copied without a shuffle.
        """

        def union_in_place_rows(new_df: DataFrame) -> DataFrame:
            return (
                new_df
                if in_place is None
                else new_df.unionByName(in_place, allowMissingColumns=True)
            )

        if not self.exists():
            return self.replace(union_in_place_rows(df), batch_no, source_version, note)
        total_rows = self.recover().total_rows_written
        replaced_count = self.read(partitions).count()
        if in_place is not None and self._is_well_packed(partitions, replaced_count):
            output_df = union_in_place_rows(self.balanced(df))
        else:
            output_df = self.balanced(union_in_place_rows(df))
        run = self._rewrite_of(
            partitions, output_df.schema, batch_no=batch_no, note=note
        )
        run = replace(
            run,
            data_version=run.version,
            source_version=source_version or run.source_version,
        )
        return self._commit(
            run, total_rows - replaced_count + self._write(output_df, run)
        )

    def repack(self, df: DataFrame, partitions: Collection[str]) -> Manifest:
        """Compact the given partitions by rewriting their unchanged rows, ``df``, as one file per partition and task."""
        run = self._rewrite_of(partitions, df.schema)
        self._write(df, run)
        return self._commit(run, run.total_rows_written)

    def skip(
        self,
        batch_no: int | None = None,
        source_version: int = 0,
        note: str | None = None,
    ) -> Manifest:
        """Commit a run that had no data to write."""
        total_rows = self.recover().total_rows_written
        run = self._next_run(
            batch_no=batch_no, source_version=source_version, action="skip", note=note
        )
        return self._commit(run, total_rows)

    def recover(self) -> Manifest:
        """Reconcile the manifest with any rows and columns written by an interrupted append."""
        manifest = self._required_manifest()
        uncommitted = [
            attempt
            for attempt in self._manifests.recent()[1:]
            if attempt.generation == manifest.generation
        ]
        if not uncommitted:
            return manifest
        attempt = uncommitted[-1]
        run = self._next_run(
            action="recover",
            batch_no=attempt.batch_no,
            data_version=attempt.version,
            schema_json=attempt.schema_json,
            drifted_columns=attempt.drifted_columns,
        )
        return self._commit(run, self._scan(run, "parquet", run.schema).count())

    def finish_first_run(
        self,
        schema: StructType,
        batch_no: int | None,
        source_version: int,
        is_whole: Callable[[DataFrame], bool],
    ) -> Manifest | None:
        """Commit an interrupted first run, if one matches the given schema, batch number and source version.

        Args:
            is_whole: Returns whether the uncommitted rows are exactly the expected ones. If not, nothing is
                committed and the next write replaces them.
        """
        if self.exists() or not self._manifests.recent():
            return None
        run = self._manifests.recent()[-1]
        expected = (
            merge_schemas(StructType(), schema),
            self._blank.partition_by,
            batch_no,
            source_version,
        )
        if (run.schema, run.partition_by, run.batch_no, run.source_version) != expected:
            return None
        if not self._data.has(f"{GENERATION}={run.generation}/_SUCCESS"):
            return None
        uncommitted_df = self._scan(run, "parquet", run.schema)
        return (
            self._commit(run, uncommitted_df.count())
            if is_whole(uncommitted_df)
            else None
        )

    def _required_manifest(self) -> Manifest:
        manifest = self.manifest()
        if not manifest.version:
            raise FileNotFoundError(
                f"Table {self.name} has not been written to {self._data.uri} yet"
            )
        return manifest

    def _folder_of(
        self, generation: int | str, manifest: Manifest, label: str = ""
    ) -> str:
        values = (
            _NULL_PARTITION if value == "null" else value
            for value in label.split("/")
            if label
        )
        partition_path = "".join(
            f"/{name}={value}" for name, value in zip(manifest.partition_by, values)
        )
        return f"{self.data_uri}/{GENERATION}={generation}{partition_path}"

    def _live_paths(self, manifest: Manifest) -> list[str]:
        retained = (
            (gen, label)
            for gen, labels in manifest.kept_partitions.items()
            for label in labels
        )
        return [
            self._folder_of(gen, manifest, label)
            for gen, label in ((manifest.generation, ""), *retained)
        ]

    def _held_partitions(self, manifest: Manifest) -> dict[str, list[str]]:
        current_files_df = self.files().filter(F.col(GENERATION) == manifest.generation)
        return {
            **manifest.kept_partitions,
            str(manifest.generation): self.partitions_of(current_files_df),
        }

    def _scan(
        self, manifest: Manifest, file_format: str, schema: StructType
    ) -> DataFrame:
        return self.scan(self._live_paths(manifest), schema, file_format)

    def _next_run(self, **changes) -> Manifest:
        previous = self.manifest()
        version = self._manifests.next_version
        started_at = datetime.now(timezone.utc).isoformat()
        run = replace(
            previous,
            version=version,
            execution_time=started_at,
            drifted_columns=[],
            data_written=False,
        )
        return replace(run, **{"note": None, **changes})

    def _in_new_folder(
        self, run: Manifest, schema: StructType, kept_partitions: dict
    ) -> Manifest:
        updated_run = replace(
            run,
            generation=run.version,
            schema_json=schema.json(),
            kept_partitions=kept_partitions,
        )
        paths = self._live_paths(updated_run)
        return replace(updated_run, data_path=paths[0], data_paths=paths)

    def _rewrite_of(
        self, partitions: Collection[str], schema: StructType, **changes
    ) -> Manifest:
        """Build the manifest for a new generation that supersedes ``partitions`` in all earlier generations."""
        run = self._next_run(action="rewrite", **changes)
        by_generation = self._held_partitions(run)
        retained = {
            gen: sorted(set(labels).difference(partitions))
            for gen, labels in by_generation.items()
        }
        retained = {gen: labels for gen, labels in retained.items() if labels}
        return self._in_new_folder(run, merge_schemas(run.schema, schema), retained)

    def _is_well_packed(self, partitions: Collection[str], row_count: int) -> bool:
        if row_count < _MIN_ROWS_IN_PLACE * len(partitions):
            return False
        file_count = self.files().filter(self.in_partitions(partitions)).count()
        return (
            file_count
            <= _MAX_SMALL_FILES * len(partitions) + row_count // _SMALL_FILE_ROWS
        )

    def _overwrite(self, df: DataFrame, **changes) -> Manifest:
        run = self._next_run(action="overwrite", **changes)
        run = self._in_new_folder(
            run, merge_schemas(StructType(), df.schema), kept_partitions={}
        )
        run = replace(run, data_version=run.version)
        return self._commit(run, self._write(df, run))

    def _write(self, df: DataFrame, run: Manifest) -> int:
        """Write the run's data files and return the row count observed in the final stage of the write."""
        self._manifests.add(run)
        self._data.make_child(f"{GENERATION}={run.generation}")
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.options(
            **_WRITE_OPTIONS
        )
        writer.option("mapreduce.output.basename", _file_prefix(run.data_version))
        # Use a separate staging directory per write to avoid committing files staged by a killed job.
        writer.option("mapreduce.job.application.attempt.id", run.version)
        with scoped_settings(
            df.sparkSession,
            _PARTITIONED_WRITE_SETTINGS if run.partition_by else WRITE_SETTINGS,
        ):
            writer.parquet(run.data_path, mode="append", partitionBy=run.partition_by)
        if self._on_written:
            self._on_written(self.name)
        return observation.get["rows"]

    def _commit(self, run: Manifest, total_rows: int) -> Manifest:
        finished_run = replace(
            run,
            total_columns_written=len(run.schema),
            total_rows_written=total_rows,
            rows_added=total_rows - run.total_rows_written,
            data_written=True,
        )
        committed = self._manifests.add(finished_run)
        if committed.drifted_columns:
            log.warning(
                "%s: schema drift in %s",
                self.name,
                ", ".join(committed.drifted_columns),
            )
        log.info(
            "%s: %s, %+d rows, %d in all",
            self.name,
            committed.action,
            committed.rows_added,
            total_rows,
        )
        return committed


def _file_prefix(version: int) -> str:
    return f"{_FILE_PREFIX}{version:08d}"


def _partition_label_sql(manifest: Manifest) -> str:
    """Return the SQL expression for a row's partition label, such as ``2018/3/5``."""
    values = [
        f"coalesce(CAST({quoted(name)} AS STRING), 'null')"
        for name in manifest.partition_by
    ]
    return f"concat_ws('/', array({', '.join(values)}))"


def _in_list_sql(expression: str, values: Collection[str]) -> str:
    """Return a SQL ``IN`` predicate; passing Spark one string is much cheaper than one literal per value."""
    return (
        f"({expression}) IN ({', '.join(map(sql_text, values))})" if values else "false"
    )
