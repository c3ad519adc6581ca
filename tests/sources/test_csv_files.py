"""Tests for scanning directories of CSV files. All contents, valid or deliberately corrupt, are synthetic."""

import csv
import gzip
import io
import random

import pytest

from skerry.sources import csv_records
from skerry.sources.csv_files import Layout, scan_csv
from skerry.sources.inventory import Folder
from tests.support import (
    at,
    make_bytes_read_counter,
    read_data_files,
    sort_nulls_first,
    rows,
)

READINGS_LAYOUT = Layout(
    "id INT, name STRING, time TIMESTAMP",
    {"name": ["name", "label"]},
    required=["id"],
    further=True,
)


@pytest.fixture(params=["whole", "split"])
def session(request, spark, monkeypatch):
    """Return a session that either reads test files whole or treats them as large files with many input splits."""
    if request.param == "whole":
        return spark
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 60)
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 16)
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 16)
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    return split_session


def test_inventory_lists_visible_files_and_opens_only_selected_files(spark, download):
    for name, text in {
        "a b/50%+[x].txt": "12345",
        "empty": "",
        "é/é": "x",
        "_hidden/a": "x",
    }.items():
        folder = Folder(spark, download(name, text))
    assert rows(folder.files(), "file", "size") == [
        ("a b/50%+[x].txt", 5),
        ("empty", 0),
        ("é/é", 1),
    ]
    assert rows(Folder(spark, f"{folder.path}/é/é").files(), "file") == [("é",)]
    assert rows(Folder(spark, f"{folder.path}/nowhere").files()) == []
    download("broken.gz", b"opening this would fail")
    assert rows(folder.lines(folder.files().filter("size = 5")), "file", "text") == [
        ("a b/50%+[x].txt", "12345")
    ]


def test_scan_parses_or_reports_every_line_and_file(session, download):
    malformed_lines = {
        "2,torn": "short",
        "": "short",
        "3,glued,,4,on,,": "overlong",
        '5,"torn in quotes': "quotes",
        '"6","whole","","but for its end': "quotes",
        "x,no number,,": "value",
        "8,no offset,2024-01-01 00:00,": "value",
    }
    lines = [
        "﻿id,name,time,unit",
        '1,"a, ""b""",2024-01-01T00:00Z,m',
        *malformed_lines,
        "id,name,time,unit",
        '"9","","",""',
    ]
    download("plain.csv", "\r\n".join(lines) + "\r\n")
    download("other.csv.gz", "label,id\nz,10")
    download("cut.csv.gz", gzip.compress(b"id\n11\n")[:-3])
    download("unfinished.csv", "id," + "n" * 70 + "\n12,")
    download("notes.txt", "name\nno id here\n" * 9)
    with scan_csv(Folder(session, download("empty.csv", "")), READINGS_LAYOUT) as scan:
        assert rows(scan.records, "id", "name", "time", "further") == [
            (1, 'a, "b"', at("2024-01-01"), [{"field": "unit", "text": "m"}]),
            (9, None, None, []),
            (10, "z", None, []),
            (12, None, None, []),
        ]
        assert rows(scan.misfits, "line", "fault") == sorted(malformed_lines.items())
        assert rows(scan.files, "file", "fault", "records", "misfits") == [
            ("cut.csv.gz", "unreadable", 0, 0),
            ("empty.csv", "empty", 0, 0),
            ("notes.txt", "no_header", 0, 0),
            ("other.csv.gz", None, 1, 0),
            ("plain.csv", None, 2, 7),
            ("unfinished.csv", None, 1, 0),
        ]
        assert rows(
            scan.files.filter("fault IS NULL"), "file", "ended", "absent", "further"
        ) == [
            ("other.csv.gz", True, ["time"], []),
            ("plain.csv", True, [], ["unit"]),
            ("unfinished.csv", False, ["name", "time"], ["n" * 70]),
        ]
        with pytest.raises(
            ValueError, match="notes.txt and 0 other files have no header id"
        ):
            scan.require_headers()


def test_large_corrupt_gzip_files_are_reported_and_yield_no_rows(
    spark, download, monkeypatch
):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 60)
    monkeypatch.setattr(csv_records, "SEARCHED_GROUPS", 2)
    rng = random.Random(3)
    compressed = gzip.compress(
        (
            "id,name\n"
            + "".join(f"{n},{rng.randbytes(50).hex()}\n" for n in range(5000))
        ).encode()
    )
    download("cut.csv.gz", compressed[: len(compressed) // 2])
    download("wrong checksum.csv.gz", compressed[:-8] + bytes(4) + compressed[-4:])
    download("sound.csv.gz", compressed)
    with scan_csv(
        Folder(spark, download("appended.csv.gz", compressed * 2)), READINGS_LAYOUT
    ) as scan:
        assert rows(scan.records.groupBy("file").count()) == [
            ("appended.csv.gz", 10_000),
            ("sound.csv.gz", 5000),
        ]
        assert rows(scan.faulty_files(), "file", "fault") == [
            ("cut.csv.gz", "unreadable"),
            ("wrong checksum.csv.gz", "unreadable"),
        ]


def test_csv_writer_output_round_trips(session, download):
    rng = random.Random(1)
    expected = []
    columns = ["id", "a", "b", "c"]
    for file_index in range(3):
        buffer, column_order = io.StringIO(), rng.sample(range(4), 4)
        records = [
            [
                f"{file_index}.{n}",
                *(
                    "".join(rng.choices(["x", " ", ",", '"', "\n", "\r\n", "é"], k=3))
                    for _ in range(3)
                ),
            ]
            for n in range(60)
        ]
        header = ["id", "a", 'the\n"b"', "c"]
        csv.writer(buffer).writerows(
            [record[n] for n in column_order] for record in [header, *records]
        )
        source = download(f"{file_index}.csv", buffer.getvalue())
        expected = expected + records
    layout = Layout.of_texts(
        dict(zip(columns, ([name] for name in header), strict=True))
    )
    with scan_csv(Folder(session, source), layout) as scan:
        assert rows(scan.misfits) == [] and rows(
            scan.records, *columns
        ) == sort_nulls_first(map(tuple, expected))


def test_scan_reads_data_once_and_splits_large_files_across_partitions(spark, download):
    rng = random.Random(2)

    def make_csv(num_rows):
        return (
            "id,name\n"
            + "".join(f"{n},{rng.randbytes(100).hex()}\n" for n in range(num_rows))
            + "torn\n"
        )

    download("large.csv", make_csv(200_000))
    for file_index in range(8):
        source = download(f"{file_index}.csv.gz", make_csv(20_000))
    get_bytes_read = make_bytes_read_counter(spark)
    with scan_csv(Folder(spark, source), READINGS_LAYOUT) as scan:
        assert scan.records.count() == 360_000 and scan.misfits.count() == 9
        assert (
            scan.records.filter("file = 'large.csv'")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )
    assert get_bytes_read() < 1.2 * sum(map(len, read_data_files(source).values()))
