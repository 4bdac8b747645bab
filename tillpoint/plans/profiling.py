"""Profile of the raw extract before cleaning, as one wide aggregate reshaped to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.sqltext import null_token_sql
from tillpoint.functions.text import null_tokens_to_null
from tillpoint.sources.invoice_lines import NUMERIC_COLUMNS, RAW_COLUMNS

#: Columns whose type is reported as text whatever they hold.
TEXT_OVERRIDES = ("customer_id", "invoicedate")
#: Columns whose distinct values are counted.
CARDINALITY_COLUMNS = ("invoice", "customer_id", "stockcode", "country")

_LONG_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _metric(metric: str, column: str | None, value: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), F.lit(column).cast("string").alias("column_name"),
                    value.cast("string").alias("value"))


def profile_report(raw: DataFrame) -> DataFrame:
    """Shape, inferred types, nulls, cancellations, date range, cardinality and negatives.

    ``raw`` is the extract as text.  Types are judged on the text after null
    tokens: ``long`` when every value is an optionally signed run of digits,
    ``double`` when every value is a decimal number, else ``string``.  Null
    counts list only columns that have nulls (NaN counts as null).  Everything
    is one aggregation pass over the table.
    """
    text = raw.select(*[null_tokens_to_null(c).alias(c) for c in raw.columns])
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in raw.columns:
        if c in TEXT_OVERRIDES:
            continue
        aggs.append(F.bool_and(F.coalesce(F.col(f"t_{c}").rlike(_LONG_TEXT), F.lit(True))).alias(f"long_{c}"))
        aggs.append(F.bool_and(F.coalesce(F.col(f"t_{c}").rlike(_DOUBLE_TEXT), F.lit(True))).alias(f"dbl_{c}"))
    for c in raw.columns:
        isnull = F.col(c).isNull()
        if c in NUMERIC_COLUMNS:
            isnull = isnull | F.isnan(F.col(c))
        aggs.append(F.count_if(isnull).alias(f"null_{c}"))
    aggs += [
        F.count_if(F.coalesce(F.col("invoice").startswith("C"), F.lit(False))).alias("cancelled_rows"),
        F.min("invoicedate").alias("min_date"),
        F.max("invoicedate").alias("max_date"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity_rows"),
    ]
    source = text.select(
        *[(F.col(c).try_cast("double") if c in NUMERIC_COLUMNS else F.col(c)).alias(c) for c in text.columns],
        *[F.col(c).alias(f"t_{c}") for c in text.columns],
    )
    wide = source.agg(*aggs)

    rows = [_metric("row_count", None, F.col("row_count")),
            _metric("column_count", None, F.lit(len(raw.columns)))]
    for c in raw.columns:
        if c in TEXT_OVERRIDES:
            kind = F.lit("string")
        else:
            kind = F.when(F.col(f"long_{c}"), "long").when(F.col(f"dbl_{c}"), "double").otherwise("string")
        rows.append(_metric("data_type", c, kind))
    null_rows = [(c, _metric("null_count", c, F.col(f"null_{c}"))) for c in raw.columns]
    rows += [
        _metric("cancelled_rows", None, F.col("cancelled_rows")),
        _metric("min_date", None, F.col("min_date")),
        _metric("max_date", None, F.col("max_date")),
        _metric("negative_quantity_rows", None, F.col("negative_quantity_rows")),
    ]
    null_array = F.filter(F.array(*[F.when(F.col(f"null_{c}") > 0, s) for c, s in null_rows]),
                          lambda x: x.isNotNull())
    report = wide.select(F.concat(F.array(*rows), null_array).alias("_m")).select(F.inline("_m"))
    # Distinct counts run as their own de-duplications (one column each) and are
    # appended as rows, instead of expanding every raw row once per counted column.
    for c in CARDINALITY_COLUMNS:
        distinct = text.filter(F.col(c).isNotNull()).select(c).distinct().agg(F.count(F.lit(1)).alias("_d"))
        report = report.unionByName(distinct.select(F.inline(F.array(_metric("distinct_count", c, F.col("_d"))))))
    return report


def preview_rows(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a stored Parquet extract, in stored order, unchanged.

    Files are taken in name order and rows in file order (``_metadata.row_index``),
    reading only as many files as needed, so a preview of a large extract does
    not scan it.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    parts = []
    found = 0
    for i, f in enumerate(files):
        part = (spark.read.parquet(f).select("*", F.lit(i).alias("_file"),
                                              F.col("_metadata.row_index").alias("_row"))
                .filter(F.col("_row") < n - found))
        got = part.limit(n - found).count()
        parts.append(part)
        found += got
        if found >= n:
            break
    if not parts:
        return spark.read.parquet(path).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_file", "_row").limit(n).drop("_file", "_row")


def _profile_sql() -> str:
    cols = list(RAW_COLUMNS)
    typed_cols = ", ".join(
        (f"CAST({null_token_sql(c)} AS DOUBLE) AS {c}" if c in NUMERIC_COLUMNS else f"{null_token_sql(c)} AS {c}")
        + f", {null_token_sql(c)} AS t_{c}" for c in cols)
    parts = ["SELECT 'row_count' AS metric, NULL AS column_name, CAST(count(*) AS VARCHAR) AS value FROM t",
             f"SELECT 'column_count', NULL, '{len(cols)}'"]
    for c in cols:
        if c in TEXT_OVERRIDES:
            parts.append(f"SELECT 'data_type', '{c}', 'string'")
        else:
            parts.append(
                f"SELECT 'data_type', '{c}', CASE WHEN bool_and(coalesce(regexp_full_match(t_{c}, "
                f"'{_LONG_TEXT[1:-1]}'), true)) THEN 'long' WHEN bool_and(coalesce(regexp_matches(t_{c}, "
                f"'{_DOUBLE_TEXT}'), true)) THEN 'double' ELSE 'string' END FROM t")
    for c in cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in NUMERIC_COLUMNS else "")
        parts.append(f"SELECT 'null_count', '{c}', CAST(count(*) AS VARCHAR) FROM t WHERE {cond} "
                     f"HAVING count(*) > 0")
    parts += [
        "SELECT 'cancelled_rows', NULL, CAST(count(*) FILTER (WHERE starts_with(invoice, 'C')) AS VARCHAR) FROM t",
        "SELECT 'min_date', NULL, min(invoicedate) FROM t",
        "SELECT 'max_date', NULL, max(invoicedate) FROM t",
        *[f"SELECT 'distinct_count', '{c}', CAST(count(DISTINCT {c}) AS VARCHAR) FROM t"
          for c in CARDINALITY_COLUMNS],
        "SELECT 'negative_quantity_rows', NULL, CAST(count(*) FILTER (WHERE quantity < 0) AS VARCHAR) FROM t",
    ]
    return f"WITH t AS (SELECT {typed_cols} FROM invoice_lines)\n" + "\nUNION ALL\n".join(parts)


#: Reference SQL (DuckDB, over raw ``invoice_lines``) for the raw-data profile.
PROFILE_REPORT_SQL = _profile_sql()

#: Reference SQL (DuckDB) for the preview: the first five stored rows.
PREVIEW_ROWS_SQL = "SELECT * FROM invoice_lines LIMIT 5"
