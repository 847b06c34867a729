"""Fixed schemas of the warehouse tables and of the raw inputs."""

from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(20, 8)
CHANGE_TYPE = T.DecimalType(21, 8)

DIM_SERIES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

FACT_OBSERVATION = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("value", VALUE_TYPE),
        T.StructField("release_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Observation rows as delivered for loading: every payload column is still text.
OBSERVATION_BATCHES = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
)

# Observations kept outside the warehouse: one batch without load ids or delivery order.
OBSERVATION_ARCHIVE = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("value", VALUE_TYPE),
        T.StructField("release_date", T.DateType()),
    ]
)

SERIES_CATALOG = T.StructType(
    [
        T.StructField("offer_seq", T.LongType()),
        T.StructField("offer_batch", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        *DIM_SERIES.fields,
    ]
)

FEED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("series_codes", T.ArrayType(T.StringType())),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

FEED_PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("endpoint", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

WAREHOUSE_TABLES = {
    "dim_series": DIM_SERIES,
    "dim_date": DIM_DATE,
    "fact_observation": FACT_OBSERVATION,
}

INPUT_TABLES = {
    **WAREHOUSE_TABLES,
    "observation_batches": OBSERVATION_BATCHES,
    "observation_archive": OBSERVATION_ARCHIVE,
    "series_catalog": SERIES_CATALOG,
    "feed_requests": FEED_REQUESTS,
    "feed_payloads": FEED_PAYLOADS,
}
