"""Series catalog and schema jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from seriesbay.operators import warehouse
from seriesbay.schemas import WAREHOUSE_TABLES
from seriesbay.session import work_dir
from seriesbay.sources.tables import read_tables, table_path, write_and_reload


def series_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_series after applying the catalog's update offers batch by batch."""
    dim_series, catalog = read_tables(spark, tables_dir, "dim_series", "series_catalog")
    return warehouse.series_upsert(dim_series, catalog)


def series_insert_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_series after applying the catalog's keep offers."""
    dim_series, catalog = read_tables(spark, tables_dir, "dim_series", "series_catalog")
    return warehouse.series_insert_missing(dim_series, catalog)


def series_seed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold all catalog batches into dim_series, write it, and return the written table."""
    dim_series, catalog = read_tables(spark, tables_dir, "dim_series", "series_catalog")
    seeded = warehouse.seed_series(dim_series, catalog)
    return write_and_reload(spark, seeded, out_dir or work_dir(spark, "series_seed"), "dim_series")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def star_schema_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing warehouse tables empty with their fixed schemas; report row counts.

    Existing tables are never altered: the empty table is written with mode ``ignore``, which
    does nothing when the path exists. Running it twice changes nothing.
    """
    counts = []
    for name, schema in WAREHOUSE_TABLES.items():
        path = table_path(tables_dir, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        counts.append(spark.read.parquet(path).groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
