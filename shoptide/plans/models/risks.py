"""Models that predict session bounces and order cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import (
    day_of_millis,
    local_date_from_seconds,
    local_hour_from_millis,
)
from shoptide.functions.values import total
from shoptide.plans.models.holdout import score, split_latest_days, train
from shoptide.plans.trade.order_join import (
    cancelled_lines,
    placed_lines,
    read_order_join_inputs,
)
from shoptide.plans.traffic.bounces import get_session_starts
from shoptide.plans.traffic.new_visitors import read_repaired_views
from shoptide.storage import materialize, scratch_folder

_LANDING_PAGE_FIELDS = (
    "common.ch",
    "common.vc",
    "common.ar",
    "common.is_new",
    "page.page_id",
)

BOUNCE_FEATURES = ["ch", "vc", "ar", "is_new", "page_id", "hour"]
CANCEL_FEATURES = ["has_coupon", "has_activity", "amount_band", "line_band"]


def bounce_examples(session_starts_df: DataFrame) -> DataFrame:
    """Build examples from each session's landing page features and its ``bounced`` label."""
    return session_starts_df.select(
        "msg_id",
        *_LANDING_PAGE_FIELDS,
        local_hour_from_millis("ts").alias("hour"),
        day_of_millis("ts").alias("dt"),
        "bounced",
    )


def bounce_propensity_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on earlier days and predict the bounce probability of each holdout session."""
    model_path = model_path or scratch_folder(spark, "bounce-model")
    session_starts_df = get_session_starts(
        read_repaired_views(spark, data_dir, *_LANDING_PAGE_FIELDS, "page.last_page_id")
    )
    train_df, holdout_df = split_latest_days(
        materialize(bounce_examples(session_starts_df), "bounce-examples")
    )
    train(train_df, BOUNCE_FEATURES, "bounced", model_path)
    return score(holdout_df, model_path, "p_bounce").select(
        "msg_id", "ch", "bounced", "p_bounce"
    )


def order_examples(placed_df: DataFrame, cancelled_df: DataFrame) -> DataFrame:
    """Build examples from the features available at order placement and the ``cancelled`` label.

    Amounts and line counts are binned on a log2 scale so that bulk orders do not dominate the fit.
    """
    orders_df = placed_df.groupBy("order_id").agg(
        local_date_from_seconds(F.min("od_ts")).alias("dt"),
        (F.count("coupon_id") > 0).alias("has_coupon"),
        (F.count("activity_id") > 0).alias("has_activity"),
        F.floor(F.log2(total("split_total_amount"))).alias("amount_band"),
        F.floor(F.log2(F.count("*"))).alias("line_band"),
    )
    labels_df = cancelled_df.select(
        "order_id", F.lit(True).alias("cancelled")
    ).distinct()
    return orders_df.join(labels_df, "order_id", "left").fillna({"cancelled": False})


def order_cancel_risk_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on earlier days and predict the cancellation probability of each holdout order."""
    model_path = model_path or scratch_folder(spark, "cancel-model")
    join_inputs = read_order_join_inputs(spark, data_dir, with_discounts=True)
    examples_df = order_examples(
        placed_lines(join_inputs), cancelled_lines(join_inputs)
    )
    train_df, holdout_df = split_latest_days(materialize(examples_df, "order-examples"))
    train(train_df, CANCEL_FEATURES, "cancelled", model_path)
    scored_df = score(holdout_df, model_path, "p_cancel")
    return scored_df.select("order_id", "has_coupon", "cancelled", "p_cancel")
