"""Sources and sinks: the raw extract, the CSV export, stored tables and views."""

from tillpoint.sources.csv import (
    is_safe_target,
    normalize_column_name,
    read_csv_text,
    read_invoice_csv,
    write_invoice_csv,
)
from tillpoint.sources.invoice_lines import (
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    apply_null_tokens,
    cast_numbers,
    read_invoice_lines,
    typed_lines,
    typed_lines_with_raw,
)
from tillpoint.sources.tables import (
    append_rows,
    new_table_path,
    overwrite_in_parts,
    overwrite_table,
    publish_view,
    read_table,
    remove_superseded,
    replace_rows,
    scratch_root,
    table_versions,
)

__all__ = [
    "NUMERIC_COLUMNS", "RAW_COLUMNS", "RAW_SCHEMA", "append_rows", "apply_null_tokens", "cast_numbers",
    "is_safe_target", "new_table_path", "normalize_column_name", "overwrite_in_parts", "overwrite_table",
    "publish_view", "read_csv_text", "read_invoice_csv", "read_invoice_lines", "read_table",
    "remove_superseded", "replace_rows", "scratch_root", "table_versions", "typed_lines", "typed_lines_with_raw",
    "write_invoice_csv",
]
