"""Field inventory of the output logs, used to detect schema drift between app releases."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.plans.traffic.log_split import (
    METADATA_COLUMNS,
    OUTPUTS,
    start_log_split,
    traffic_log,
)
from shoptide.storage import materialize
from shoptide.streaming.warehouse import Warehouse, replay

_FIELD_KEYS = ("dest", "vc", "field_path")
_VALUE_KEYS = (*_FIELD_KEYS, "kind", "text")
_OBJECT_SCHEMA = "map<string,variant>"
# Type inference is expensive, so only run it on values that could be an object or an array.
_VALUE_TYPE_SQL = """CASE WHEN startswith(text, '{') OR startswith(text, '[')
    THEN substring_index(schema_of_variant(value), '<', 1) ELSE 'STRING' END"""


def _read_top_level_fields(warehouse: Warehouse, dest: str) -> DataFrame:
    """Read the top-level fields of a log's records, restoring the names sent by the app."""
    reserved_pattern = "|".join(METADATA_COLUMNS)
    context_exprs = "try_variant_get(sent.common, '$.vc', 'string')", "bigint(sent.ts)"
    version_sql, ts_sql = (
        ("string(NULL)", "bigint(NULL)") if dest == "error" else context_exprs
    )
    return (
        traffic_log(warehouse, dest)
        .records()
        .select(F.from_json("record", _OBJECT_SCHEMA).alias("sent"))
        .selectExpr(
            "sent", f"'{dest}' AS dest", f"{version_sql} AS vc", f"{ts_sql} AS ts"
        )
        .selectExpr("dest", "vc", "ts", "explode_outer(sent) AS (name, value)")
        .filter(~F.col("name").isin(*METADATA_COLUMNS))
        .withColumn(
            "field_path",
            F.regexp_replace("name", rf"^_(_*(?:{reserved_pattern}))\z", "$1"),
        )
        .selectExpr(
            *_FIELD_KEYS, "value", "1L AS record_ct", "ts AS first_ts", "ts AS last_ts"
        )
    )


def _explode_objects(fields_df: DataFrame) -> DataFrame:
    """Flatten objects by one level, producing one row per nested field."""
    members = F.coalesce(F.col("members"), F.create_map(F.lit(""), "value"))
    field_path = F.nvl2("members", F.concat_ws(".", "field_path", "name"), "field_path")
    return (
        fields_df.withColumn("members", F.col("value").try_cast(_OBJECT_SCHEMA))
        .select("*", F.explode_outer(members).alias("name", "member"))
        .withColumns({"field_path": field_path, "value": F.col("member")})
        .select(fields_df.columns)
    )


def _with_kind_and_text(fields_df: DataFrame) -> DataFrame:
    """Add each value's ``kind`` and ``text``. The text is empty for arrays and null for nulls."""
    return (
        fields_df.withColumn("text", F.col("value").cast("string"))
        .withColumn("kind", F.expr(_VALUE_TYPE_SQL))
        .withColumn("text", F.expr("if(kind = 'ARRAY', '', text)"))
    )


def _aggregate_field_stats(
    fields_df: DataFrame, *keys: str, **extra_aggs: str
) -> DataFrame:
    aggs = {"record_ct": "sum(record_ct)", **extra_aggs}
    aggs |= {"first_ts": "min(first_ts)", "last_ts": "max(last_ts)"}
    return fields_df.groupBy(*keys).agg(
        *[F.expr(sql).alias(name) for name, sql in aggs.items()]
    )


def build_field_inventory(warehouse: Warehouse) -> DataFrame:
    """Compute the record count, cardinality and time range per log, app version and field path.

    The first pass counts each distinct value in the top two levels of a record. Deeper objects are
    counted as values, and later passes flatten only those objects until none remain.
    """
    fields_df = reduce(
        DataFrame.union, [_read_top_level_fields(warehouse, dest) for dest in OUTPUTS]
    )
    level_dfs = []
    while not level_dfs or not fields_df.isEmpty():
        level_dfs.append(
            materialize(
                _aggregate_field_stats(
                    _with_kind_and_text(_explode_objects(fields_df)), *_VALUE_KEYS
                ),
                "field-values",
            )
        )
        objects_df = level_dfs[-1].filter("kind = 'OBJECT'")
        fields_df = objects_df.withColumn("value", F.parse_json("text")).select(
            fields_df.columns
        )
    values_df = reduce(DataFrame.union, level_dfs).filter(
        "kind != 'OBJECT' AND text IS NOT NULL"
    )
    if len(level_dfs) > 1:
        # Re-aggregate, since a key containing a dot can collide with the path of a nested field.
        values_df = _aggregate_field_stats(values_df, *_VALUE_KEYS)
    return _aggregate_field_stats(
        values_df, *_FIELD_KEYS, value_ct="count_if(kind != 'ARRAY')"
    )


def log_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field present in the five output logs, per app version."""
    return build_field_inventory(replay(spark, data_dir, start_log_split))
