"""JDBC source for lookup tables and sink for summary tables.

Requires the database's JDBC driver on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import joins
from shoptide.sources.tables import LOOKUP_COLUMNS

SCHEME = "jdbc:"
ROWS_PER_BATCH = 10_000
# Minimum in-memory size of a row, excluding its string data.
_ESTIMATED_ROW_BYTES = 100


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` fits within the broadcast size limit.

    Spark has no size statistics for JDBC tables, so this fetches a bounded sample to measure.
    """
    sample = df.limit(joins.MAX_BROADCAST_BYTES // _ESTIMATED_ROW_BYTES + 1)
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", *df.columns)) + _ESTIMATED_ROW_BYTES
    )
    return (sample.agg(size_bytes).first()[0] or 0) <= joins.MAX_BROADCAST_BYTES


def read_lookup(spark: SparkSession, url: str, name: str) -> DataFrame:
    """Read a lookup table as strings to match its Parquet schema, and broadcast it if small."""
    df = spark.read.jdbc(url, name, properties={"fetchsize": str(ROWS_PER_BATCH)})
    df = df.selectExpr(
        *[f"string({column}) AS {column}" for column in LOOKUP_COLUMNS[name]]
    )
    return F.broadcast(df) if _is_broadcastable(df) else df


def append_rows(df: DataFrame, url: str, table: str, max_connections: int = 16) -> None:
    """Insert rows in batches. Retries may insert duplicates, so the table should merge by key."""
    options = {"batchsize": str(ROWS_PER_BATCH), "numPartitions": str(max_connections)}
    df.write.jdbc(url, table, mode="append", properties=options)
