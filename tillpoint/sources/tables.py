"""Stored tables that are replaced in one step, catalog names for them, and views.

A stored table is a folder with one subfolder per version and a short log that names them.  A load writes its
rows into a new subfolder and adds one line to the log last, in a single file.  Readers follow the log's newest
line, so they see the old rows up to that moment and the new ones after it, never a missing, empty, partial or
mixed table.  A load that fails or is stopped leaves no line and thus no trace in the table.

A version may consist of several folders.  Adding or replacing some rows then writes only the new folder and names
the unchanged ones again, so its cost follows the rows that change, not the table.

Earlier versions stay readable until their folders are removed.  One load at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_SCHEMA = "version bigint, folder string"
#: Version folders that this process has written; only these are ever removed.
_written_here: set[str] = set()


def table_versions(spark: SparkSession, path: str) -> DataFrame:
    """``version, folder`` of every finished load of the table, 1 for the first; one row per folder."""
    return read_or_empty(spark, f"{path}/_versions", _VERSION_SCHEMA)


def _version_folders(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[str]]:
    """The number and folders of the newest version, or of the given one; 0 and none if it doesn't exist."""
    versions = table_versions(spark, path)
    wanted = versions.agg(F.max("version")).first()[0] if version is None else version
    folders = versions.filter(F.col("version") == wanted).orderBy("folder").collect()
    return (wanted if folders else 0), [r["folder"] for r in folders]


def _add_version(spark: SparkSession, path: str, number: int, folders: list[str]) -> int:
    """Name the folders of version ``number`` in the log; a single file, so that readers see all of them or none."""
    lines = spark.createDataFrame([(number, folder) for folder in folders], _VERSION_SCHEMA).coalesce(1)
    lines.write.mode("append").parquet(f"{path}/_versions")
    return number


def _new_folder(path: str) -> str:
    folder = f"version-{uuid.uuid4().hex[:12]}"
    _written_here.add(f"{path}/{folder}")
    return folder


def _source_folders(rows: DataFrame) -> list[str]:
    """The version folders, or parts of them, whose files hold ``rows`` (a scan of a stored table)."""
    folder = F.regexp_extract("_metadata.file_path", r"(version-\w+(?:/part=[^/]+)?)/[^/]+$", 1)
    return [r[0] for r in rows.select(folder).distinct().collect()]


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each action in the block as soon as it ends.

    Spark would keep them until the JVM clears its memory, so the shuffles of several steps would fill the disks together.
    """
    conf, key = spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        yield
    finally:
        conf.set(key, before)


def _write_files(df: DataFrame, folder: str, *partition_by: str) -> None:
    with shuffle_files_removed(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(folder)


def overwrite_table(df: DataFrame, path: str, name: str | None = None,
                    partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` with ``df`` in one step; return the new version's number.

    With a ``name`` the new version also becomes the catalog table of that name, for readers who know no path.
    """
    spark, folder = df.sparkSession, _new_folder(path)
    last, _ = _version_folders(spark, path)
    if partition_by:
        # Rebalance on the partition columns so each partition gets a few right-sized files.
        _write_files(df.hint("rebalance", *partition_by), f"{path}/{folder}", *partition_by)
    else:
        _write_files(df, f"{path}/{folder}")
    _add_version(spark, path, last + 1, [folder])
    if name:
        point_name(spark, name, f"{path}/{folder}", bool(partition_by))
    return last + 1


def overwrite_in_parts(df: DataFrame, path: str, part: Column) -> int:
    """As :func:`overwrite_table`, with one folder per value of ``part``, so that :func:`replace_rows` can leave parts alone.

    The files keep all columns of ``df``, which may have none called ``part``.
    """
    spark, folder = df.sparkSession, _new_folder(path)
    last, _ = _version_folders(spark, path)
    _write_files(df.withColumn("part", part).hint("rebalance", "part"), f"{path}/{folder}", "part")
    parts = _source_folders(spark.read.schema(df.schema).parquet(f"{path}/{folder}"))
    if not parts:  # a table without rows still needs its columns
        df.write.mode("append").parquet(f"{path}/{folder}")
    _written_here.update(f"{path}/{p}" for p in parts)
    return _add_version(spark, path, last + 1, parts or [folder])


def append_rows(df: DataFrame, path: str) -> int:
    """Add ``df`` to a stored table in one step; only the new rows are written.  Returns the new version's number.

    Catalog names stay on the version that they were given with; so they do after :func:`replace_rows`.
    """
    last, folders = _version_folders(df.sparkSession, path)
    folder = _new_folder(path)
    _write_files(df, f"{path}/{folder}")
    return _add_version(df.sparkSession, path, last + 1, [*folders, folder])


def replace_rows(df: DataFrame, path: str, where: Column) -> int:
    """Replace the stored rows for which ``where`` is true with ``df`` in one step; return the new version's number.

    Folders without such a row stay as they are.  Of the others, the remaining rows are written again.
    """
    spark = df.sparkSession
    last, folders = _version_folders(spark, path)
    touched = _source_folders(read_table(spark, path).filter(where)) if folders else []
    if touched:
        others = spark.read.parquet(*[f"{path}/{f}" for f in touched]).filter(~F.coalesce(where, F.lit(False)))
        df = others.unionByName(df)
    folder = _new_folder(path)
    _write_files(df, f"{path}/{folder}")
    return _add_version(spark, path, last + 1, [*(f for f in folders if f not in touched), folder])


def point_name(spark: SparkSession, name: str, folder: str, partitioned: bool = False) -> None:
    """Make ``name`` the catalog table over ``folder``; a table that has the same columns moves there in one step."""
    schema = spark.read.parquet(folder).schema
    if not partitioned and spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of a stored table, or of an earlier ``version`` of it; works in any session.

    A plain Parquet folder without versions is read as it is.
    """
    _, folders = _version_folders(spark, path, version)
    if not folders and version is not None:
        raise ValueError(f"{path} has no version {version}")
    return spark.read.parquet(*[f"{path}/{folder}" for folder in folders] or [path])


def remove_superseded(spark: SparkSession, path: str) -> list[str]:
    """Remove the files of all versions but the newest, for rows that must not survive anywhere.

    Only folders that this process has written are removed.  The others are returned, for their owner to remove.
    """
    _, current = _version_folders(spark, path)
    old = {r["folder"] for r in table_versions(spark, path).collect()}.difference(current)
    left = []
    for folder in (f"{path}/{f}" for f in sorted(old)):
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if folder in _written_here:
            files.delete(target, True)
        elif files.exists(target):
            left.append(folder)
    return left


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Scan a stored table that may not have been written yet; only a missing path counts as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a view of this session called ``name``; a view stores no rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; it is read from the session
    and never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def new_table_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`scratch_root` for one run's table."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
