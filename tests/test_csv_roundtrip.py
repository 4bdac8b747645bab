"""CSV export and reading: an exact round trip of awkward text (rows made up for the test)."""

from __future__ import annotations

import os
import tempfile

from tillpoint.sources.csv import read_csv_text, read_invoice_csv, write_invoice_csv
from tillpoint.sources.invoice_lines import RAW_SCHEMA, typed_lines
from tillpoint.sources.tables import new_table_path

ROWS = [
    ("500001", "20123A", '7" CAFÉ, TRAY', "2", "2023-01-02 10:00:00", "2.50", "12583.0", "France"),
    ("500002", "0042", "  LEADING AND TRAILING  ", "1", "2023-01-02 10:00:00", "3.0", " 12000.0 ", "Côte d'Ivoire"),
    ("C500003", "SHIP", "\tTAB INSIDE\t", "-1", "02/01/2023 10:00", "NaN", "nan", "Unspecified "),
    ("500004", "MANUAL", "a note, with commas; and \"quotes\"", "1.5", "", "NA", None, None),
]


def test_round_trip_keeps_text_exactly(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    write_invoice_csv(raw, path)
    back = read_csv_text(spark, path)
    assert back.columns == list(RAW_SCHEMA.fieldNames())
    got = {r["invoice"]: tuple(r) for r in back.collect()}
    for row in ROWS:
        # the empty field comes back as null, as the export cannot tell them apart
        assert got[row[0]] == tuple(None if v == "" else v for v in row)


def test_typed_reading_matches_typed_table(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    write_invoice_csv(raw, path)
    got = sorted(map(tuple, read_invoice_csv(spark, path).collect()), key=str)
    want = sorted(map(tuple, typed_lines(raw).collect()), key=str)
    assert got == want
    by_invoice = {r[0]: r for r in got}
    assert by_invoice["500002"][1] == "0042" and by_invoice["C500003"][5] is None
    assert by_invoice["500004"][3] == 1.5 and by_invoice["500004"][4] is None


def test_packed_exports_hold_the_same_lines_in_several_files(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/invoice_lines.parquet").select("invoice", "stockcode", "country").repartition(3)
    path = new_table_path(spark, "export")
    write_invoice_csv(raw, path, single_file=False, compressed=True)
    files = [f for f in os.listdir(path.removeprefix("file:")) if f.endswith(".csv.gz")]
    plain = new_table_path(spark, "export")
    write_invoice_csv(raw, plain)
    assert len(files) == 3
    assert sorted(map(str, read_csv_text(spark, path).collect())) == sorted(map(str, read_csv_text(spark, plain).collect()))
