"""Tests for CSV parsing and landing folders. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv as python_csv
import gzip
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import evaluate_on_texts, collect_rows, create_string_df
from tillhouse.columns import with_normalised_names
from tillhouse.functions import csv
from tillhouse.plans.intake.csv_files import audit_files
from tillhouse.sources import csv_cuts, csv_text
from tillhouse.sources.archive import restore_files
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.tables import landing_files


def _parse_csv(content):
    return F.transform(csv.records(content), csv.fields)


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    expected = {}
    for _ in range(300):
        rows = [
            [
                "".join(rng.choices('aé ,"\\\r\n', k=rng.randrange(5)))
                for _ in range(rng.randrange(1, 5))
            ]
            for _ in range(rng.randrange(1, 5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([python_csv.QUOTE_MINIMAL, python_csv.QUOTE_ALL])
        python_csv.writer(buffer, quoting=quoting).writerows(rows)
        expected[buffer.getvalue()] = rows
    assert evaluate_on_texts(spark, _parse_csv, expected) == expected


def test_handles_bom_empty_lines_and_unescaped_quotes(spark):
    expected = {
        "": [],
        '\ufeff"a",b\r\n\r\n1,2': [["a", "b"], ["1", "2"]],
        '5" nail,x\n7" nail,y\n': [['5" nail', "x"], ['7" nail', "y"]],
        " \n,\n": [[" "], ["", ""]],
    }
    assert evaluate_on_texts(spark, _parse_csv, expected) == expected


def test_long_field_is_not_truncated(spark):
    field = 'a"b,' * 100_000
    content = '"' + field.replace('"', '""') + '",end'
    assert evaluate_on_texts(spark, _parse_csv, [content])[content] == [[field, "end"]]


def test_dataframe_columns_and_csv_headers_are_normalised_consistently(spark):
    expected = {
        "Order ID": "order_id",
        "SUB-CATEGORY": "sub_category",
        " Prix.É ": "_prix.é_",
    }
    assert evaluate_on_texts(spark, csv.column_name, expected) == expected
    assert with_normalised_names(create_string_df(spark, expected)).columns == list(
        expected.values()
    )
    with pytest.raises(ValueError, match="ship_mode"):
        with_normalised_names(
            create_string_df(spark, {"Ship Mode": "a", "Ship-Mode": "b"})
        )


@pytest.mark.parametrize(
    "piece_bytes", [16, 100, 10**6], ids=["by line", "mixed", "whole"]
)
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, piece_bytes):
    files = {
        "long 1+1%.csv": "\ufeff\r\nB,A\r\n"
        + "".join(f'"b,{n}",a{n}\r\n' for n in range(200))
        + "B,A",
        "deep/[short].csv": "A,C\na\n\nA,C\n,c,surplus\n",
        "breaks.csv": 'A,B\n"two\nlines",' + "b" * 200,
        "many breaks.csv": '"N\note",A,B\r\n'
        + "".join(f',"a\r\n\n""{n}""","\nb"\r\n,x,\r\n' for n in range(150)),
        "inches.csv": "A,B\n" + '5" nail,b\n' * 31,
        "inches and breaks.csv": "A,B\n" + '5" nail,b\n"two\nlines",b\n' * 9,
        "refused.csv": "A,a\n" + "1,2\n" * 50,
    }
    folder = LandingFolder(spark, str(tmp_path / "drop é"))
    restore_files(
        spark.createDataFrame(files.items(), "path string, content string"), folder.uri
    )
    sizes = dict(folder.listing().select("path", "size_bytes").collect())
    assert sizes == {path: len(content.encode()) for path, content in files.items()}

    records = CsvFiles(folder, folder.listing(), piece_bytes).records(["a", "b", "c"])
    actual = collect_rows(csv_text.split_records(records, ["a", "b", "c"], ["path"]))
    assert actual == Counter(
        [
            *(("long 1+1%.csv", f"a{n}", f"b,{n}", None) for n in range(200)),
            ("long 1+1%.csv", "A", "B", None),
            ("deep/[short].csv", "a", None, None),
            ("deep/[short].csv", "A", None, "C"),
            ("deep/[short].csv", None, None, "c"),
            ("breaks.csv", "two\nlines", "b" * 200, None),
            *(("many breaks.csv", f'a\r\n\n"{n}"', "\nb", None) for n in range(150)),
            *[("many breaks.csv", "x", None, None)] * 150,
            *[("inches.csv", '5" nail', "b", None)] * 31,
            *[
                ("inches and breaks.csv", first_field, "b", None)
                for first_field in ('5" nail', "two\nlines")
            ]
            * 9,
        ]
    )


def test_split_and_unsplit_reads_match_on_random_boms_quotes_and_newlines(
    spark, tmp_path
):
    rng = random.Random(2)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
    ]
    prefixes = ["", "\ufeff", "a,b\n", '\ufeff\n"a",b\r\n']
    texts = [
        (f"{n}.csv", rng.choice(prefixes) + "".join(rng.choices(tokens, k=n % 60)))
        for n in range(240)
    ]
    files = spark.createDataFrame(texts, "path string, content string")
    folder = LandingFolder(spark, str(tmp_path))
    restore_files(files, folder.uri)
    unsplit = csv_text.with_header(files)
    split = CsvFiles(folder, folder.listing(), piece_bytes=9)
    assert dict(split.headers.select("path", "names").collect()) == dict(
        unsplit.select("path", "names").collect()
    )
    expected = collect_rows(
        csv_text.body_records(unsplit, ["a"], ["path"]), "path", "record"
    )
    assert collect_rows(split.records(["a"]), "path", "record") == expected


def test_multiline_record_requires_valid_closing_quote():
    lines = b'a,""\n' * 50_000
    assert csv_cuts.find_record_end(pa.BufferReader(b'1,"open\n' + lines), 0, 3) == 7
    assert (
        csv_cuts.find_record_end(
            pa.BufferReader(b'1,"open\n' + lines + b'",2\n3'), 0, 3
        )
        == len(lines) + 11
    )


def test_splitting_oversized_archived_files_preserves_results(spark, odd_dir):
    files = landing_files(spark, odd_dir)
    unsplit, split = map(
        csv_text.with_header,
        (files, csv_text.split_and_repartition(files, task_bytes=4, piece_records=2)),
    )
    assert split.count() > unsplit.count()
    assert collect_rows(audit_files(split)) == collect_rows(audit_files(unsplit))
    columns = ["order_id", "city", "sales"]
    passthrough = ["path", "batch_no"]
    assert collect_rows(
        csv_text.read_columns(split, columns, passthrough)
    ) == collect_rows(csv_text.read_columns(unsplit, columns, passthrough))


def test_restore_rejects_path_traversal(spark, tmp_path):
    files = create_string_df(spark, {"path": "../escaped.csv", "content": "a"})
    with pytest.raises(Exception, match="outside the landing folder"):
        restore_files(files, (tmp_path / "landing").as_uri())
    assert not (tmp_path / "escaped.csv").exists()


@pytest.mark.parametrize("piece_bytes", [40, csv_text.TASK_BYTES])
def test_reads_records_from_gzip_files(spark, tmp_path, piece_bytes):
    csv_bytes = (
        "Order ID,City\r\n" + "".join(f'O-{n},"é\n""{n}"""\r\n' for n in range(30))
    ).encode()
    contents = {
        "a.csv.gz": gzip.compress(csv_bytes),
        "two members.gz": gzip.compress(csv_bytes[:50]) + gzip.compress(csv_bytes[50:]),
        "not compressed.gz": csv_bytes,
    }
    for name, content in {
        **contents,
        "empty.gz": gzip.compress(b""),
        "no bytes.gz": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    folder = LandingFolder(spark, str(tmp_path))
    columns = ["order_id", "city"]
    records = CsvFiles(folder, folder.listing(), piece_bytes).records(columns)
    expected = Counter(
        (name, f"O-{n}", f'é\n"{n}"') for name in contents for n in range(30)
    )
    assert collect_rows(csv_text.split_records(records, columns, ["path"])) == expected
