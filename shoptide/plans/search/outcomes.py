"""Search keyword conversion to product views, cart additions and checkouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.clock import day_of_millis
from shoptide.functions.values import safe_divide
from shoptide.functions.words import Splitter, script_runs
from shoptide.operators.ordered import max_before, with_running_aggregates
from shoptide.plans.search.keywords import is_search_result
from shoptide.sources.app_log import is_product_view, is_session_start, read_views
from shoptide.storage import materialize


def _funnel_step_conditions() -> dict[str, Column]:
    """Return the page view predicate for each funnel step."""
    return {
        "product": is_product_view(),
        "cart": F.array_contains("actions.action_id", "cart_add"),
        "checkout": F.col("page.page_id") == "trade",
    }


def attribute_search_outcomes(page_views: DataFrame) -> DataFrame:
    """Return each search's ``ts`` and ``phrase``, with a conversion flag for each funnel step.

    A device's activity is attributed to a search from its result page until the next search or
    session start, so each step is attributed to at most one search.
    """
    step_conditions = _funnel_step_conditions()
    views = page_views.select(
        "common.mid",
        "ts",
        "msg_id",
        F.when(is_search_result(), F.col("page.item")).alias("phrase"),
        (is_search_result() | is_session_start()).alias("starts_over"),
        *[condition.alias(name) for name, condition in step_conditions.items()],
    ).filter(F.greatest("starts_over", *step_conditions))
    origin = F.when(F.col("starts_over"), F.struct("ts", "msg_id", "phrase"))
    return (
        with_running_aggregates(
            materialize(views, "views"),
            ["mid"],
            ["ts", "msg_id"],
            origin=max_before(origin),
        )
        .withColumn("origin", F.coalesce(origin, "origin"))
        .filter("origin.phrase IS NOT NULL")
        .groupBy("mid", "origin.ts", "origin.msg_id", "origin.phrase")
        .agg(*[(F.count_if(name) > 0).alias(name) for name in step_conditions])
    )


def compute_keyword_conversion(
    outcomes: DataFrame, tokenize: Splitter = script_runs
) -> DataFrame:
    """Count searches and their conversions to each funnel step, per day and keyword."""
    return (
        outcomes.withColumn(
            "keyword", F.explode(F.array_distinct(tokenize(F.col("phrase"))))
        )
        .groupBy(day_of_millis("ts").alias("dt"), "keyword")
        .agg(
            F.count("*").alias("search_ct"),
            *[
                F.count_if(name).alias(f"{name}_ct")
                for name in _funnel_step_conditions()
            ],
        )
        .withColumn("checkout_rate", safe_divide("checkout_ct", "search_ct"))
    )


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion funnel for each search keyword."""
    page_fields = ("page.page_id", "page.last_page_id", "page.item", "page.item_type")
    return compute_keyword_conversion(
        attribute_search_outcomes(
            read_views(spark, data_dir, *page_fields, "actions.action_id")
        )
    )
