"""The raw invoice-line extract and its typed reading.

The shop system exports every column as text.  Reading applies the export's
null tokens to every column and casts ``quantity`` and ``price`` to double;
everything else stays text exactly as exported (identifiers keep leading
zeros, descriptions keep their spaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.text import null_tokens_to_null

#: The eight exported columns, in export order.
RAW_COLUMNS = (
    "invoice", "stockcode", "description", "quantity",
    "invoicedate", "price", "customer_id", "country",
)
#: Columns that are numbers once read; the rest stay text.
NUMERIC_COLUMNS = ("quantity", "price")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet copy of the raw extract (all columns text)."""
    return spark.read.parquet(path)


def apply_null_tokens(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Turn empty fields and null tokens into nulls in the given text columns."""
    return df.withColumns({c: null_tokens_to_null(c) for c in columns if c in df.columns})


def cast_numbers(df: DataFrame) -> DataFrame:
    """Cast quantity and price text to double (a non-number fails the query)."""
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC_COLUMNS})


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw text lines with null tokens applied and numbers cast, as the CSV reader yields them."""
    return cast_numbers(apply_null_tokens(raw))


def typed_lines_with_raw(raw: DataFrame, prefix: str = "raw_") -> DataFrame:
    """Typed lines plus an untouched copy of every raw column under ``prefix``."""
    keep = raw.select(*[F.col(c) for c in raw.columns],
                      *[F.col(c).alias(prefix + c) for c in RAW_COLUMNS])
    return typed_lines(keep)
