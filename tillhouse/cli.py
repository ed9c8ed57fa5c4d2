"""Command-line interface for running the full pipeline, individual layers and table maintenance."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.columns import DAY_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from tillhouse.functions.parsing import DATE_FORMAT
from tillhouse.operators.quality import DECLARABLE_TYPES, CastRules
from tillhouse.session import build_session
from tillhouse.storage.table import Table
from tillhouse.warehouse import Warehouse
from tillhouse.warehouse.adoption import adopt
from tillhouse.warehouse.catalog import publish_gold
from tillhouse.warehouse.compaction import compact
from tillhouse.warehouse.erasure import erase_customers
from tillhouse.warehouse.gold import GOLD_DATASETS
from tillhouse.warehouse.layers import DATE_PARTITIONED_TABLES
from tillhouse.warehouse.repair import replay_quarantine
from tillhouse.warehouse.rollback import withdraw_batch
from tillhouse.warehouse.verification import verify

_PARTITION_COLUMNS = {"day": DAY_PARTITION_COLUMNS, "month": MONTH_PARTITION_COLUMNS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so the process exits non-zero and schedulers detect the failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(args.log_level)
    warehouse = Warehouse(
        build_session(args.master),
        args.warehouse,
        layouts=dict.fromkeys(
            DATE_PARTITIONED_TABLES, _PARTITION_COLUMNS[args.partition_by]
        ),
        rules=CastRules(date_format=args.date_format).declaring(dict(args.column_type)),
        as_of=getattr(args, "as_of", None),
        keep_receipts=getattr(args, "keep_receipts", False),
    )

    match args.command:
        case "run":
            warehouse.run(args.landing)
        case "bronze":
            warehouse.run_bronze(args.landing)
        case "silver":
            warehouse.run_silver()
        case "gold":
            warehouse.run_gold(args.dataset or GOLD_DATASETS)
        case "compact":
            compact(warehouse.tables[args.table])
        case "repair":
            released_table = Table(warehouse.spark, f"{warehouse.root}/released")
            replay_quarantine(
                warehouse.silver.quarantine, released_table, warehouse.silver.rules
            )
        case "adopt":
            adopt(warehouse.bronze, args.old_table, args.state_files)
        case "withdraw":
            withdraw_batch(warehouse, args.batch_no)
        case "erase":
            _print_files(
                erase_customers(
                    warehouse, warehouse.spark.read.text(args.ids).toDF("customer_id")
                )
            )
        case "publish":
            print(*publish_gold(warehouse.gold, args.prefix).values(), sep="\n")
        case "unneeded":
            _print_files(warehouse.unneeded_files())
        case "status":
            _print_status(warehouse)
        case "verify":
            _verify(warehouse)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    common.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    common.add_argument(
        "--date-format",
        default=DATE_FORMAT,
        help="how the files write dates (%(default)s)",
    )
    common.add_argument(
        "--partition-by",
        default="day",
        choices=_PARTITION_COLUMNS,
        help="the layout of new tables (%(default)s)",
    )
    common.add_argument(
        "--column-type",
        action="append",
        default=[],
        type=lambda declaration: declaration.partition("=")[::2],
        metavar="NAME=TYPE",
        help=f"store a further column in silver as {', '.join(DECLARABLE_TYPES)}; give the same to every run",
    )
    common.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING", "ERROR")
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="the folder in which CSV files arrive"
    )
    landing.add_argument(
        "--keep-receipts",
        action="store_true",
        help="in the first run: make batches possible to withdraw",
    )
    as_of = argparse.ArgumentParser(add_help=False)
    as_of.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day on which order windows end; by default the latest order's",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load retail order files into a warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "run",
        parents=[common, landing, as_of],
        help="run bronze, silver and gold in turn",
    )
    subparsers.add_parser(
        "bronze",
        parents=[common, landing],
        help="load new and changed files into bronze",
    )
    subparsers.add_parser(
        "silver", parents=[common], help="bring silver and the quarantine up to date"
    )
    gold_parser = subparsers.add_parser(
        "gold", parents=[common, as_of], help="bring the gold tables up to date"
    )
    gold_parser.add_argument(
        "--dataset", action="append", choices=GOLD_DATASETS, help="only this table"
    )
    compact_parser = subparsers.add_parser(
        "compact", parents=[common], help="merge a table's small files"
    )
    compact_parser.add_argument("table", choices=DATE_PARTITIONED_TABLES)
    subparsers.add_parser(
        "repair", parents=[common], help="retry quarantined rows with further formats"
    )
    adopt_parser = subparsers.add_parser(
        "adopt", parents=[common], help="take over an older bronze table and its ledger"
    )
    adopt_parser.add_argument(
        "--old-table",
        required=True,
        help="the Parquet folder of the older bronze table",
    )
    adopt_parser.add_argument(
        "--state-files", required=True, help="its JSON state file, or a folder of them"
    )
    withdraw_parser = subparsers.add_parser(
        "withdraw", parents=[common, as_of], help="undo one load run in every layer"
    )
    withdraw_parser.add_argument("batch_no", type=int)
    erase_parser = subparsers.add_parser(
        "erase",
        parents=[common],
        help="erase customers and list the files left to remove",
    )
    erase_parser.add_argument(
        "--ids", required=True, help="a text file with one customer id per line"
    )
    publish_parser = subparsers.add_parser(
        "publish", parents=[common], help="register the gold tables in the catalog"
    )
    publish_parser.add_argument(
        "--prefix",
        default="",
        help="put in front of their names, such as a database and a dot",
    )
    subparsers.add_parser(
        "unneeded",
        parents=[common],
        help="list the data files that a retention job may remove",
    )
    subparsers.add_parser(
        "status", parents=[common], help="show each table's last run and its folders"
    )
    subparsers.add_parser(
        "verify",
        parents=[common],
        help="check the tables against their manifests and sources",
    )
    return parser


def _print_status(warehouse: Warehouse) -> None:
    for name, table in warehouse.tables.items():
        if not table.exists():
            print(f"{name}: not written yet")
            continue
        manifest = table.manifest()
        print(
            f"{name}: {manifest.total_rows_written} rows, {manifest.total_columns_written} columns; "
            f"batch {manifest.batch_no}: {manifest.action}, {manifest.rows_added:+d} rows at {manifest.execution_time}"
        )
        for data_path in manifest.data_paths:
            print(f"  data: {data_path}")


def _print_files(files_df: DataFrame) -> None:
    for file in files_df.toLocalIterator():
        print(file.size_bytes, file.path, sep="\t")


def _verify(warehouse: Warehouse) -> None:
    failed_checks = verify(warehouse).filter("faults > 0").collect()
    if failed_checks:
        raise SystemExit(
            "\n".join(
                f"{row.dataset}: {row.faults} {row.check}" for row in failed_checks
            )
        )
    print("All tables agree with their manifests and sources.")
