"""Input tables at ``<folder>/<name>.parquet``, each a single file or a landing directory."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptide.storage import list_child_names

# Returns a lookup table by name.
LookupReader = Callable[[str], DataFrame]


def string_columns_ddl(*names: str) -> str:
    """Return a DDL schema that declares each name as a string column."""
    return ", ".join(f"`{name}` string" for name in names)


TOPICS = ("topic_log", "topic_db", "topic_config", "topic_stock")
MESSAGE_SCHEMA = "msg_id bigint, msg_key string, arrived_at timestamp, payload string"

# Columns of the code dictionary and dimension tables; the first column is the key.
LOOKUP_COLUMNS = {
    "base_dic": ("dic_code", "dic_name", "parent_code", "create_time", "operate_time"),
    "dim_sku_info": (
        "id",
        "spu_id",
        "price",
        "sku_name",
        "sku_desc",
        "weight",
        "tm_id",
        "category3_id",
        "is_sale",
        "create_time",
    ),
    "dim_spu_info": ("id", "spu_name", "description", "category3_id", "tm_id"),
    "dim_base_trademark": ("id", "tm_name"),
    "dim_base_category3": ("id", "name", "category2_id"),
    "dim_base_category2": ("id", "name", "category1_id"),
    "dim_base_category1": ("id", "name"),
    "dim_base_province": ("id", "name"),
}

SCHEMAS = {
    **dict.fromkeys(TOPICS, MESSAGE_SCHEMA),
    **{name: string_columns_ddl(*columns) for name, columns in LOOKUP_COLUMNS.items()},
    "feed_lines": string_columns_ddl("feed", "line"),
}

# A topic's files may be in subdirectories, e.g. when a job ingests it batch by batch.
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


def _path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a whole input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[name]).options(**_RECURSIVE_READ_OPTIONS)
        if name in SCHEMAS
        else spark.read
    )
    return reader.parquet(_path(folder, name))


def make_lookup_reader(spark: SparkSession, folder: str) -> LookupReader:
    return partial(read_table, spark, folder)


def table_glob(folder: str, name: str) -> str:
    """Return a glob pattern that matches the table's file or directory.

    The streaming file source requires a plain path to be a directory, but a glob may match a file.
    """
    return f"{folder}/{{{name}.parquet}}"


def stream_files(
    spark: SparkSession, path: str, schema: str, rate_limits: Mapping[str, int]
) -> DataFrame:
    """Read existing and newly arriving Parquet files as a stream.

    ``rate_limits`` holds the file source options that limit the micro-batch size.
    """
    return (
        spark.readStream.schema(schema)
        .options(**rate_limits, **_RECURSIVE_READ_OPTIONS)
        .parquet(path)
    )


def stream_feed_lines(
    spark: SparkSession, folder: str, rate_limits: Mapping[str, int]
) -> DataFrame:
    """Stream the text feeds as ``(feed, line)`` rows.

    Reads plain text files from ``feed_lines/feed=<name>/`` if ``feed_lines/`` exists, and otherwise
    falls back to the ``feed_lines`` Parquet table.
    """
    if "feed_lines" not in list_child_names(spark, folder):
        path_glob = table_glob(folder, "feed_lines")
        return stream_files(spark, path_glob, SCHEMAS["feed_lines"], rate_limits)
    reader = spark.readStream.schema(string_columns_ddl("value", "feed")).options(
        **rate_limits
    )
    return reader.text(f"{folder}/feed_lines").selectExpr("feed", "value AS line")
