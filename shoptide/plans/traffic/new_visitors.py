"""Repair the new-visitor flag.

The app sends ``is_new = '1'`` whenever it has no local data, including after a reinstall. A
device's first record determines its first-visit date, and the flag is reset to ``'0'`` on records
from any other date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis
from shoptide.operators.joins import LONG_MIN
from shoptide.operators.skew import salted_lookup
from shoptide.sources.app_log import filter_page_views, get_valid_records
from shoptide.sources.envelope import json_object, drop_json_members
from shoptide.sources.tables import read_table
from shoptide.storage import materialize
from shoptide.streaming.tables import BATCH_COLUMN, SnapshotTable
from shoptide.streaming.warehouse import Warehouse, create_scratch_warehouse

DEVICE_VISITS_SCHEMA = "mid string, first_visit_dt date, last_visit_dt date, record_ct bigint, repaired_ct bigint"


def claims_new() -> Column:
    return F.col("common.is_new").eqNullSafe("1")


def _infer_first_visit_day() -> Column:
    """Use the event date for a device flagged as new; otherwise assume it visited the day before."""
    return F.date_sub(day_of_millis("ts"), (~claims_new()).cast("int"))


def first_visits(records: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Return ``(mid, first_visit_dt)``, derived from each device's first message.

    On a stream, Spark keeps these dates as keyed state. ``seed`` is a stream of the device table;
    dates from its latest snapshot take precedence over any message.
    """
    candidates = records.select(
        "common.mid", _infer_first_visit_day().alias("first_visit_dt"), "msg_id"
    )
    if seed is not None:
        candidates = candidates.union(
            seed.select("mid", "first_visit_dt", LONG_MIN // 2 - F.col(BATCH_COLUMN))
        )
    return candidates.groupBy("mid").agg(
        F.min_by("first_visit_dt", "msg_id").alias("first_visit_dt")
    )


def is_first_visit_day() -> Column:
    return day_of_millis("ts") == F.col("first_visit_dt")


def clear_is_new_flag(common: Column) -> Column:
    """Set ``is_new`` to '0' in the compact JSON string of a ``common`` section flagged as new."""
    replaced = F.regexp_replace(common, '([{,]"is_new":)"?1"?', '$1"0"')
    rebuilt = json_object(drop_json_members(common, ["is_new"]), is_new=F.lit('"0"'))
    # The regex is unsafe with nested objects, which could have their own is_new field.
    return F.when(F.locate("{", common, 2) == 0, replaced).otherwise(rebuilt)


def repair_is_new(records: DataFrame, first_visit_dates: DataFrame) -> DataFrame:
    """Clear ``is_new`` on records that are not from the device's first-visit day.

    Only records flagged as new can change, so the rest bypass the join.
    ``records`` is read more than once.
    """
    flagged_new = records.filter(claims_new()).select("*", "common.mid")
    flag = F.when(is_first_visit_day(), "1").otherwise("0")
    repaired = (
        salted_lookup(flagged_new, first_visit_dates, ["mid"])
        .withColumn("common", F.col("common").withField("is_new", flag))
        .select(records.columns)
    )
    return records.filter(~claims_new()).unionByName(repaired)


def materialize_repaired_views(messages: DataFrame, *field_paths: str) -> DataFrame:
    """Materialize the given fields of a full log's page views, with ``is_new`` repaired."""
    records = materialize(
        get_valid_records(messages, "common.is_new", *field_paths), "records"
    )
    return materialize(
        repair_is_new(filter_page_views(records), first_visits(records)), "views"
    )


def read_repaired_views(
    spark: SparkSession, data_dir: str, *field_paths: str
) -> DataFrame:
    return materialize_repaired_views(
        read_table(spark, data_dir, "topic_log"), *field_paths
    )


def device_visits(records: DataFrame) -> DataFrame:
    """Return each device's first and last visit dates, record count and repaired record count."""
    daily_stats = records.groupBy("common.mid", day_of_millis("ts").alias("dt")).agg(
        F.min("msg_id").alias("msg_id"),
        F.min_by(_infer_first_visit_day(), "msg_id").alias("first_visit_dt"),
        F.count("*").alias("record_ct"),
        F.count_if(claims_new()).alias("claim_ct"),
    )
    daily_flag_counts = F.collect_list(
        F.when(F.col("claim_ct") > 0, F.struct("dt", "claim_ct"))
    )
    first_visit_date = F.min_by("first_visit_dt", "msg_id")
    valid_flag_count = F.try_element_at(
        F.map_from_entries(daily_flag_counts), first_visit_date
    )
    return daily_stats.groupBy("mid").agg(
        first_visit_date.alias("first_visit_dt"),
        F.max("dt").alias("last_visit_dt"),
        F.sum("record_ct").alias("record_ct"),
        (F.sum("claim_ct") - F.coalesce(valid_flag_count, F.lit(0))).alias(
            "repaired_ct"
        ),
    )


def device_visit_table(warehouse: Warehouse) -> SnapshotTable:
    return warehouse.layer(
        SnapshotTable, "dim_visitor_first_visit", DEVICE_VISITS_SCHEMA, keys=["mid"]
    )


def rebuild_device_visits(warehouse: Warehouse) -> DataFrame:
    """Rebuild the device table from the full log. The table can seed a new log split."""
    records = get_valid_records(warehouse.topic_so_far("topic_log"), "common.is_new")
    return device_visit_table(warehouse).rebuild(device_visits(records))


def visitor_first_visit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first-visit date and how often its new-visitor flag was repaired."""
    return rebuild_device_visits(create_scratch_warehouse(spark, data_dir))
