"""Reading and writing the warehouse's Parquet tables.

A warehouse folder holds one Parquet table per name, ``<folder>/<name>.parquet``. Reads use
the fixed schemas, so a scan reads only the columns a query selects and filters reach the
Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from seriesbay.schemas import INPUT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a warehouse folder, with its fixed schema."""
    reader = spark.read
    schema = INPUT_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, tables_dir, n) for n in names)


def write_table(df: DataFrame, tables_dir: str, name: str) -> str:
    """Write a table to a folder that must not exist yet; returns its path.

    Writes never target a path being read: callers pass a fresh folder and switch readers to it
    only after every write has succeeded.
    """
    path = table_path(tables_dir, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Write a table, then read it back; the read-back frame has no lineage to the inputs."""
    write_table(df, tables_dir, name)
    return spark.read.schema(df.schema).parquet(table_path(tables_dir, name))


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if its path doesn't exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, or none if it doesn't exist. Only the listing reaches the driver."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, landing_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """One table as a stream, or every Parquet file that lands in ``landing_dir``.

    A table may be a folder of Parquet files or a single file. File streams watch folders, so a
    single file is picked by name in the folder that holds it.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if landing_dir is not None:
        return reader.option("pathGlobFilter", "*.parquet").parquet(landing_dir)
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    if found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
