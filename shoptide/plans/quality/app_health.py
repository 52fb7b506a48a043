"""Health metrics per app version, used to decide whether to continue a rollout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis
from shoptide.functions.values import safe_divide, whole_number
from shoptide.sources.app_log import read_records


def compute_version_health(records_df: DataFrame) -> DataFrame:
    """Aggregate device counts, errors and launch times per day and app version.

    The share of error-free devices is the primary metric: unlike the error count, it cannot be
    skewed by a single device in a crash loop.
    """
    loading_ms = whole_number("start.loading_time")
    device_stats_df = records_df.groupBy(
        day_of_millis("ts").alias("dt"), "common.vc", "common.mid"
    ).agg(
        F.count("err").alias("error_ct"),
        F.count("start").alias("launch_ct"),
        F.count(loading_ms).alias("timed_ct"),
        F.sum(loading_ms).alias("loading_ms"),
    )
    return device_stats_df.groupBy("dt", "vc").agg(
        F.count("*").alias("device_ct"),
        F.sum("launch_ct").alias("launch_ct"),
        F.sum("error_ct").alias("error_ct"),
        safe_divide(F.count_if(F.col("error_ct") == 0), F.count("*")).alias(
            "error_free_share"
        ),
        safe_divide(F.sum("loading_ms"), F.sum("timed_ct")).alias("mean_loading_ms"),
    )


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of error-free devices and the mean launch time per day and app version."""
    required_fields = ("common.vc", "start.loading_time", "err.error_code")
    return compute_version_health(read_records(spark, data_dir, *required_fields))
