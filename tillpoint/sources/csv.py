"""CSV source and sink for the raw invoice-line export.

The export is a Latin-1 CSV with a header row, fields quoted where needed and
inner quotes doubled.  Reading never infers types: every field is read as text
with a declared schema, header names are normalised, null tokens become nulls
and only quantity and price are cast.  A missing path is an error.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillpoint.sources.invoice_lines import typed_lines

#: Options shared by reader and writer so that a round trip is lossless.
_DIALECT = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def normalize_column_name(name: str) -> str:
    """Strip, lower-case and replace each space by ``_`` (``' Customer ID '`` -> ``customer_id``)."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_column_name`; colliding names are an error."""
    names = [normalize_column_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def write_invoice_csv(df: DataFrame, path: str, single_file: bool = True, compressed: bool = False) -> None:
    """Write lines as the shop system's CSV export (replacing ``path``).

    ``single_file`` gathers the rows into one file, as the export delivers them;
    leave it off for large extracts so every task writes its own parts.
    ``compressed`` packs each part with gzip.  A packed part is read by one task, so parts then end after a million lines.
    """
    out = df.coalesce(1) if single_file else df
    packing = {"compression": "gzip", "maxRecordsPerFile": 0 if single_file else 1_000_000} if compressed else {}
    (out.write.mode("overwrite").options(**_DIALECT, **packing)
        .option("nullValue", "").option("emptyValue", '""')
        .csv(path))


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read an export with every column as text and normalised column names.

    The header is read first (one line) to declare a string schema, so no type
    is ever inferred.  ``multiline`` allows quoted line breaks, at the cost of
    reading each file in one task.
    """
    reader = spark.read.options(**_DIALECT).option("multiLine", str(multiline).lower())
    header = reader.option("inferSchema", "false").csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = (reader.schema(schema).option("enforceSchema", "false")
          .option("mode", "FAILFAST").option("nullValue", "").csv(path))
    return normalize_columns(df)


def read_invoice_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the raw export: text columns, null tokens as nulls, quantity and price as double."""
    return typed_lines(read_csv_text(spark, path, multiline))


def is_safe_target(source: str, target: str) -> bool:
    """True when writing to ``target`` cannot overwrite ``source`` (neither contains the other)."""
    def norm(p: str) -> str:
        return re.sub(r"/+$", "", re.sub(r"^file:", "", p))
    s, t = norm(source), norm(target)
    return not (s == t or s.startswith(t + "/") or t.startswith(s + "/"))
