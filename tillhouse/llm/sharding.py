"""Reshard a Parquet corpus with minimal data movement, rewriting only the files that have outgoing rows.

A shard is an ordered list of files, so it has no size limit. A row's ``slot`` is its index within the shard.
Transfers are planned as a minimum-cost flow from current shard sizes to target capacities (see ``flow``). Each source
shard keeps a prefix of its rows and transfers the rest in contiguous blocks. Only row sizes are shuffled: blocks are
copied by the tasks that read them. The driver holds one size per shard and, as with any scan, the file paths.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.columns import quoted, unique_column_name
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.flow import Transfer, plan_min_cost_transfers
from tillhouse.operators.ordering import with_running_total
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize, scratch_tables

_FILES_SCHEMA = "shard int, path string, first_slot long, count long, size long"


def row_size() -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus one separator byte, so the size is always positive."""
    return F.octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class ShardedTable:
    """A sharded table's ``schema`` and ``files`` manifest (shard, path, first slot, row count and size).

    Rows are identified only by file and row index, so nulls, duplicate rows and extra columns are preserved.
    """

    files: DataFrame
    schema: StructType

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, n_shards: int) -> ShardedTable:
        """Assign a Parquet table's files to shards round-robin in path order, without rewriting them."""
        df = spark.read.parquet(path)
        numbered_files = with_running_total(
            materialize(_aggregate_file_stats(df)).withColumn("one", F.lit(1)),
            [],
            ["path"],
            "one",
        )
        shard = ((F.col("running_total") - 1) % n_shards).cast("int").alias("shard")
        return cls(
            _with_first_slots(
                numbered_files.select(shard, "path", "count", "size"), ["path"]
            ),
            df.schema,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, table_dir: str, schema: StructType
    ) -> ShardedTable:
        """Load the sharded table that ``reshard`` wrote to ``table_dir``."""
        return cls(
            spark.read.schema(_FILES_SCHEMA).parquet(f"{table_dir}/files"), schema
        )

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based index within the shard.

        Existing columns with these names are overwritten in the result but remain unchanged in the files.
        """
        df, file_col = self._rows_of(self.files)
        slot = F.col(file_col).first_slot + F.col(file_col).row
        return df.withColumns({"shard": F.col(file_col).shard, "slot": slot}).drop(
            file_col
        )

    def sizes(self) -> dict[int, int]:
        return dict(self.files.groupBy("shard").agg(F.sum("size")).collect())

    def reshard(
        self,
        capacities: int | Sequence[int],
        output_dir: str,
        move_cost: Callable[[int, int], int] | None = None,
    ) -> ShardedTable:
        """Redistribute rows into new shards, writing moved blocks and the file manifest to a new ``output_dir``.

        Source files are never modified. Files with no outgoing rows are reused, and rows that do not move keep their
        slots. The manifest is written last, so an interrupted run leaves the original shards valid. Rows are not split:
        each is assigned to the transfer containing its midpoint, so a transfer is off by at most half a row per end.

        Args:
            capacities: The capacity of each target shard in bytes, or the number of equally sized shards.
            move_cost: See ``plan_min_cost_transfers``.
        """
        spark = self.files.sparkSession
        sizes = self.sizes()
        if isinstance(capacities, int):
            capacities = [
                (sum(sizes.values()) + shard) // capacities
                for shard in range(capacities)
            ]
        transfer_ranges = _build_transfer_ranges(
            spark, plan_min_cost_transfers(sizes, capacities, move_cost)
        )
        retained_sizes = transfer_ranges.filter("shard = new_shard").select(
            "shard", F.col("end").alias("staying")
        )
        files = with_running_total(self.files, ["shard"], ["first_slot"], "size").join(
            retained_sizes, "shard", "left"
        )
        files = materialize(
            files.withColumn("first_byte", F.col("running_total") - F.col("size"))
        )
        needs_rewrite = F.col("running_total") > F.zeroifnull("staying")

        new_files = self._rewrite(
            files.filter(needs_rewrite), transfer_ranges, f"{output_dir}/data"
        )
        reused_files = files.filter(~needs_rewrite).withColumn(
            "run", _run_sort_key(F.lit(False), F.col("shard"), F.col("first_slot"))
        )
        _with_first_slots(
            new_files.union(reused_files.select(*new_files.columns)), ["run", "path"]
        ).write.parquet(f"{output_dir}/files")
        return ShardedTable.open(spark, output_dir, self.schema)

    def _rewrite(
        self, files: DataFrame, transfer_ranges: DataFrame, output_dir: str
    ) -> DataFrame:
        """Copy the row blocks in ``files`` to their target shards and return statistics for the new files."""
        spark = files.sparkSession
        df, file_col = self._rows_of(files)
        shard_col, run_col, block_col, join_key = (
            unique_column_name(name, df)
            for name in ("to_shard", "run", "block", "block_file")
        )
        with scratch_tables(spark, "sharding") as write_scratch:
            row_sizes = write_scratch(
                df.select(
                    F.col(file_col).withField("size", row_size()).alias("row")
                ).select("row.*")
            )
            blocks = write_scratch(_to_row_ranges(row_sizes, transfer_ranges))
            lookup_df = blocks.select(
                F.col("file").alias(join_key),
                F.struct("new_shard", "first", "last").alias(block_col),
            )
            joined_df = lookup_join(
                df.withColumn(join_key, F.col(file_col).file),
                lookup_df,
                [join_key],
                blocks.count(),
            )
            source, block = F.col(file_col), F.col(block_col)
            sort_key = _run_sort_key(
                block.new_shard != source.shard,
                source.shard,
                source.first_slot,
                source.split,
            )
            joined_df.filter(source.row.between(block.first, block.last)).select(
                *map(quoted, self.schema.names),
                block.new_shard.alias(shard_col),
                sort_key.alias(run_col),
            ).write.partitionBy(shard_col, run_col).parquet(output_dir)

        written_df = spark.read.schema(
            StructType([*self.schema]).add(shard_col, "integer").add(run_col, "string")
        ).parquet(output_dir)
        return materialize(
            _aggregate_file_stats(
                written_df, F.col(shard_col).alias("shard"), F.col(run_col).alias("run")
            )
        )

    def _rows_of(self, files: DataFrame) -> tuple[DataFrame, str]:
        """Return the rows in ``files`` and the name of an added struct of file metadata, ``row`` and ``split``."""
        spark = files.sparkSession
        paths = [
            re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(row.path))
            for row in files.select("path").collect()
        ]
        df = spark.read.schema(self.schema).parquet(*paths)
        file_col, join_key, position_col = (
            unique_column_name(name, df) for name in ("file", "file_key", "position")
        )
        metadata = df.metadataColumn("_metadata")
        df = df.withColumns(
            {
                join_key: F.md5(metadata.file_path),
                position_col: F.array(metadata.row_index, metadata.file_block_start),
            }
        )
        file_info = F.struct(F.md5("path").alias("file"), *files.drop("path").columns)
        lookup_df = files.select(
            F.md5("path").alias(join_key), file_info.alias(file_col)
        )
        row_counts = files.select(F.md5("path").alias(join_key), "count")
        joined_df = lookup_join(
            df, lookup_df, [join_key], len(paths), key_rows=row_counts
        )
        row_location = (
            F.col(file_col)
            .withField("row", F.col(position_col)[0])
            .withField("split", F.col(position_col)[1])
        )
        return (
            joined_df.withColumn(file_col, row_location).drop(join_key, position_col),
            file_col,
        )


def _aggregate_file_stats(df: DataFrame, *group_cols: Column) -> DataFrame:
    path = df.metadataColumn("_metadata").file_path.alias("path")
    row_sizes = df.select(*group_cols, path, row_size().alias("size"))
    return row_sizes.groupBy(*row_sizes.columns[:-1]).agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )


def _with_first_slots(files: DataFrame, order_by: list[str]) -> DataFrame:
    first_slot = (F.col("running_total") - F.col("count")).alias("first_slot")
    cumulative_df = with_running_total(files, ["shard"], order_by, "count")
    return materialize(
        cumulative_df.select("shard", "path", first_slot, "count", "size")
    )


def _build_transfer_ranges(spark: SparkSession, transfers: list[Transfer]) -> DataFrame:
    """Convert each transfer to a byte range in its source shard, with the retained range first."""
    offsets: dict[int, int] = defaultdict(int)
    ranges = []
    for source, target, size in transfers:
        ranges.append((source, target, offsets[source], offsets[source] + size))
        offsets[source] += size
    return materialize(
        spark.createDataFrame(ranges, "shard int, new_shard int, start long, end long")
    )


def _to_row_ranges(row_sizes: DataFrame, transfer_ranges: DataFrame) -> DataFrame:
    """Convert byte ranges to row ranges: the ``first`` and ``last`` row index per ``file`` and ``new_shard``."""
    cumulative_df = with_running_total(
        row_sizes.select("shard", "file", "first_byte", "row", "size"),
        ["file"],
        ["row"],
        "size",
    )
    midpoint = F.col("first_byte") + F.col("running_total") - F.ceil(F.col("size") / 2)
    joined_df = lookup_join(
        cumulative_df, transfer_ranges, ["shard"], transfer_ranges.count()
    )
    return (
        joined_df.filter((F.col("start") <= midpoint) & (midpoint < F.col("end")))
        .groupBy("file", "new_shard")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"))
    )


def _run_sort_key(
    is_moved: Column, source_shard: Column, first_slot: Column, split: Column | int = 0
) -> Column:
    """Build a sort key for a contiguous run of source file rows: retained rows first, then by original position."""
    return F.format_string(
        "%d-%09d-%018d-%018d",
        is_moved.cast("int"),
        source_shard,
        first_slot,
        F.lit(split),
    )
