"""Approximate traffic metrics from sketches whose size is independent of traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis
from shoptide.functions.values import whole_number
from shoptide.sources.app_log import filter_page_views, read_views, get_valid_records
from shoptide.streaming.tables import SnapshotTable
from shoptide.streaming.warehouse import Warehouse, create_scratch_warehouse

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def visitor_sketches(page_views: DataFrame) -> DataFrame:
    """Compute the view count and a HyperLogLog sketch of device IDs per day and channel."""
    return page_views.groupBy(day_of_millis("ts").alias("dt"), "common.ch").agg(
        F.count("*").alias("pv_ct"),
        F.hll_sketch_agg(F.xxhash64("common.mid"), SKETCH_BITS).alias("visitors"),
    )


def roll_up_visitors(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches into estimates by day, by channel, by both and overall."""
    grains = F.array(*map(F.lit, ("day_channel", "day", "channel", "all")))
    return (
        sketches.cube("dt", "ch")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("pv_ct").alias("pv_ct"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias(
                "visitor_estimate"
            ),
        )
        .select("grain", "dt", "ch", "pv_ct", "visitor_estimate")
    )


def visitor_sketch_table(warehouse: Warehouse) -> SnapshotTable:
    schema = "dt date, ch string, pv_ct bigint, visitors binary"
    return warehouse.layer(
        SnapshotTable, "dws_traffic_visitor_sketch", schema, keys=["dt", "ch"]
    )


def rebuild_visitor_sketches(warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily visitor sketch table from the full log."""
    views = filter_page_views(
        get_valid_records(warehouse.topic_so_far("topic_log"), "common.ch")
    )
    return visitor_sketch_table(warehouse).rebuild(visitor_sketches(views))


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device counts at four grains from the persisted daily sketches."""
    return roll_up_visitors(
        rebuild_visitor_sketches(create_scratch_warehouse(spark, data_dir))
    )


def compute_dwell_quantiles(page_views: DataFrame) -> DataFrame:
    """Compute approximate dwell time quantiles per day and page, without interpolation."""
    duration = whole_number("page.during_time").alias("ms")
    dwell_times = page_views.select(
        day_of_millis("ts").alias("dt"), "page.page_id", duration
    )
    quantiles = F.percentile_approx("ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        dwell_times.filter("ms IS NOT NULL")
        .groupBy("dt", "page_id")
        .agg(
            F.count("*").alias("view_ct"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate dwell time quantiles per day and page for the full log."""
    return compute_dwell_quantiles(
        read_views(spark, data_dir, "page.page_id", "page.during_time")
    )
