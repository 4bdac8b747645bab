"""A 20-line hand-made export with hand-derived results, and edge cases of the cleaning rules.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import clean_transactions
from tillpoint.plans import  profiling
from tillpoint.sources.csv import read_csv_text, read_invoice_csv
from tillpoint.sources.invoice_lines import typed_lines

GOLDEN_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,MUG,2,2010-11-30 23:50:00,2.50,11.0,France
1001,A1,MUG,2,2010-11-30 23:50:00,2.50,11.0,France
1001,A1,MUG,1,2010-11-30 23:50:00,2.50,11.0,France
1002,B2,"7"" CAFÉ, TRAY",4,2010-12-01 00:10:00,1.25,11.0,Spain
1003,A1,MUG RED,3,2010-12-15 10:00:00,3.00,20.0,Spain
1003,A1,MUG RED,3,2010-12-15 10:00:00,3.00,20,Spain
1003,A1,MUG RED,3,2010-12-15 10:00:00,3.0,20.0,Spain
c1004,B2,TRAY,10,2011-02-01 09:00:00,1.00,30.0,Norway
1005,B2,TRAY,1,2011-02-03 08:00:00,1.50," 30.0 ",Italy
1006,D4,PEN,5,2011-02-03 12:00:00,0.20,40.0,
C1007,A1,MUG,-2,2011-02-04 09:00:00,2.50,11.0,France
C1008,A1,MUG,-1,2011-02-04 09:30:00,2.50,,France
1009,A1,MUG,1,2011-02-05 09:00:00,2.50,,France
1010,A1,,1,2011-02-05 10:00:00,2.50,11.0,France
1010,A1,"   ",1,2011-02-05 10:00:00,2.50,11.0,France
1010,A1,NA,1,2011-02-05 10:00:00,2.50,11.0,France
1011,A1,MUG,0,2011-02-06 10:00:00,2.50,11.0,France
1011,B2,TRAY,-3,2011-02-06 10:00:00,0,11.0,France
1012,A1,MUG,1,2011-02-07 10:00:00,0,11.0,France
1012,B2,TRAY,1,2011-02-07 10:00:00,NaN,11.0,France
"""


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="latin-1", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def golden(spark):
    return read_invoice_csv(spark, _write(GOLDEN_CSV))


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_csv_reads_header_names_and_tokens(golden):
    assert golden.columns == ["invoice", "stockcode", "description", "quantity", "invoicedate", "price",
                              "customer_id", "country"]
    rows = golden.collect()
    assert len(rows) == 20
    assert rows[3]["description"] == '7" CAFÉ, TRAY'
    assert rows[8]["customer_id"] == " 30.0 "
    assert rows[14]["description"] == "   "
    assert rows[13]["description"] is None and rows[15]["description"] is None
    assert rows[19]["price"] is None


def test_profile(spark):
    raw = read_csv_text(spark, _write(GOLDEN_CSV))
    got = {(r["metric"], r["column_name"]): r["value"] for r in profiling.profile_report(raw).collect()}
    assert got[("row_count", None)] == "20" and got[("column_count", None)] == "8"
    nulls = {k[1]: v for k, v in got.items() if k[0] == "null_count"}
    assert nulls == {"description": "2", "price": "1", "customer_id": "2", "country": "1"}
    assert got[("distinct_count", "invoice")] == "12" and got[("distinct_count", "customer_id")] == "6"
    assert got[("distinct_count", "stockcode")] == "3" and got[("distinct_count", "country")] == "4"
    assert got[("cancelled_rows", None)] == "2" and got[("negative_quantity_rows", None)] == "3"
    assert got[("min_date", None)] == "2010-11-30 23:50:00" and got[("max_date", None)] == "2011-02-07 10:00:00"
    assert got[("data_type", "quantity")] == "long" and got[("data_type", "price")] == "double"
    assert got[("data_type", "customer_id")] == "string"


# -- edge cases -----------------------------------------------------------------

RAW = "invoice string, stockcode string, description string, quantity string, invoicedate string, " \
      "price string, customer_id string, country string"


def _typed(spark, rows):
    return typed_lines(spark.createDataFrame(rows, RAW))


def test_missing_path_is_an_error(spark):
    with pytest.raises(Exception):
        read_invoice_csv(spark, "/tmp/run-no-such-folder/export.csv").count()


def test_header_with_spaces_is_normalised(spark):
    path = _write("Invoice, Customer ID ,StockCode\n1,2,3\n")
    assert read_csv_text(spark, path).columns == ["invoice", "customer_id", "stockcode"]


def test_customer_id_cleanup_and_quantity_truncation(spark):
    rows = [("1", "A", "X", "0.5", "2011-01-01 10:00:00", "1.0", "  ", "UK"),
            ("2", "A", "X", "2.7", "2011-01-01 10:00:00", "1.0", "10.00", "UK"),
            ("3", "A", "X", "1", "2011-01-01 10:00:00", "1.0", "1.0.0", "UK"),
            ("4", "A", "X", "1", "2011-01-01 10:00:00", "1.0", "100", "UK"),
            (None, "A", "X", "1", None, "1.0", "7", "UK")]
    got = {r["customer_id"]: r for r in clean_transactions(_typed(spark, rows)).collect()}
    assert set(got) == {"", "10.00", "1.0", "100", "7"}
    assert got[""]["quantity"] == 0 and got["10.00"]["quantity"] == 2
    assert got["7"]["invoice"] is None and got["7"]["invoicedate"] is None and got["7"]["invoice_year"] is None


def test_blank_descriptions_and_nan_price(spark):
    rows = [("1", "A", "\t", "1", "2011-01-01 10:00:00", "1.0", "5", "UK"),
            ("2", "A", " ", "1", "2011-01-01 10:00:00", "1.0", "5", "UK"),
            ("3", "A", " MUG ", "1", "2011-01-01 10:00:00", "1.0", "5", "UK"),
            ("4", "A", "MUG", "1", "2011-01-01 10:00:00", "NaN", "5", "UK")]
    got = clean_transactions(_typed(spark, rows)).collect()
    assert [r["description"] for r in got] == [" MUG "]


def test_bad_date_fails_only_on_kept_rows(spark):
    cancelled = [("C1", "A", "X", "-1", "01/02/2011 10:00", "1.0", "5", "UK"),
                 ("2", "A", "X", "1", "2011-01-01 10:00:00", "1.0", "5", "UK")]
    assert clean_transactions(_typed(spark, cancelled)).filter(F.col("invoice_year") > 2000).count() == 1
    kept = [("3", "A", "X", "1", "01/02/2011 10:00", "1.0", "5", "UK")]
    with pytest.raises(Exception):
        clean_transactions(_typed(spark, kept)).collect()


def test_shop_time_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = [("1", "A", "X", "1", "2010-03-28 01:30:00", "1.0", "5", "UK")]
        got = clean_transactions(_typed(spark, rows)).first()["invoicedate"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2010, 3, 28, 1, 30)


def test_step_by_step_operators_equal_the_fused_cleaning(golden):
    from tillpoint.operators import cleaning as c
    stepwise = (golden.transform(c.drop_cancelled).transform(c.drop_missing_customer)
                .transform(c.drop_blank_description).transform(lambda d: c.keep_positive(d, "quantity"))
                .transform(lambda d: c.keep_positive(d, "price")).transform(c.dedup_rows))
    fused = golden.filter(c.passes_filters()).dropDuplicates()
    assert sorted(map(tuple, stepwise.collect()), key=str) == sorted(map(tuple, fused.collect()), key=str)
    assert stepwise.count() == 8


def test_quoted_line_break_with_multiline_reading(spark):
    path = _write('Invoice,Description\n1,"TWO\nLINES"\n2,PLAIN\n')
    rows = read_csv_text(spark, path, multiline=True).collect()
    assert [r["description"] for r in rows] == ["TWO\nLINES", "PLAIN"]
