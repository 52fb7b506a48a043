"""Scalability tests: skewed keys are distributed across tasks and query plans stay efficient."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from shoptide import catalog
from shoptide.operators import joins, ordered, scopes, skew
from shoptide.plans.dimensions.products import with_product_group
from shoptide.plans.trade import carts
from shoptide.plans.trade.order_join import (
    order_events,
    build_order_join_inputs,
    read_order_join_inputs,
    build_wide_rows,
)
from shoptide.plans.traffic import sessions
from shoptide.sources.changes import read_changes
from shoptide.sources.tables import read_table
from shoptide.storage import materialize
from shoptide.streaming.event_time import NUM_JOIN_SALTS, interval_join
from shoptide.streaming.warehouse import catch_up, create_scratch_warehouse
from tests.support.compare import get_executed_plan
from tests.support.event_log import rows_read_by_job_group
from tests.support.topics import Inbox, insert, update, view

ROW_COUNT = 600_000


@pytest.fixture
def setting(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(
            f"spark.sql.{key}", spark.conf.get(f"spark.sql.{key}")
        )
        spark.conf.set(f"spark.sql.{key}", value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(setting):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    setting("autoBroadcastJoinThreshold", "-1")
    setting("adaptive.coalescePartitions.enabled", "false")
    setting("shuffle.partitions", "32")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and timestamp."""
    is_hot = F.col("id") % 3 == 0
    key, ts = (F.when(is_hot, 0).otherwise(F.col("id") % n) for n in (50_000, 997))
    return spark.range(ROW_COUNT).withColumns({"key": key, "ts": ts})


def get_largest_task_share(df, column):
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_running_aggregates_distribute_hot_key(as_on_a_cluster, skewed):
    numbered_df = ordered.with_running_aggregates(
        skewed, ["key"], ["ts", "id"], older=ordered.sum_before(F.lit(1))
    )
    assert get_largest_task_share(numbered_df, "older") < 0.15
    assert (
        numbered_df.filter("key = 0").select("older").distinct().count() > ROW_COUNT / 3
    )


def test_running_aggregates_plan_stays_small_with_many_slices(
    spark, setting, tiny_slices
):
    setting("shuffle.partitions", "4096")
    df = spark.range(100_000).withColumn("key", F.col("id") % 3)
    numbered_df = ordered.with_running_aggregates(
        df, ["key"], ["id"], older=ordered.sum_before(F.lit(1))
    )
    assert (
        numbered_df._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN")
        < 20
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key(spark, as_on_a_cluster, skewed, hot_side):
    sides = [skewed, spark.range(50_000).toDF("key")]
    joined_df = skew.salted_join(
        skew.JoinSpec(*(sides if hot_side == "left" else sides[::-1]), ["key"])
    )
    assert get_largest_task_share(joined_df, "id") < 0.15
    assert joined_df.count() == ROW_COUNT


def test_key_distributed_over_time_is_not_salted(spark):
    left, right = (
        spark.range(ROW_COUNT).selectExpr("0 AS key", f"id AS {ts_col}")
        for ts_col in "ab"
    )
    join_spec = skew.JoinSpec(
        left, right, ["key"], joins.TimeRangeCondition("a", "b", 5)
    )
    assert skew.find_hot_keys(join_spec) == [skew.HotKeys()]


@pytest.mark.parametrize("repeated", ["od", "oi", "act", "cou"])
def test_wide_order_join_distributes_duplicate_messages(
    spark, as_on_a_cluster, inbox, repeated
):
    tables = (
        "order_detail",
        "order_info",
        "order_detail_activity",
        "order_detail_coupon",
    )
    row = {"id": 1, "order_id": 1, "order_detail_id": 1, "source_type": 1}
    inbox.send("topic_db", *[insert(table, 0, **row) for table in tables])
    inbox.store("base_dic", ("1", "known"))
    msg_ids = F.sequence(
        F.lit(1), F.when(F.col(repeated).isNotNull(), 100_000).otherwise(1)
    )
    events_df = order_events(read_changes(spark, inbox.path))
    events_df = materialize(
        events_df.withColumn("msg_id", F.explode(msg_ids)), "events"
    )
    wide_df = build_wide_rows(
        build_order_join_inputs(events_df, read_table(spark, inbox.path, "base_dic"))
    )
    assert get_largest_task_share(wide_df, "id") < 0.15
    assert wide_df.count() == 100_000


def test_hot_row_sample_size_is_bounded(spark):
    df = spark.range(50_000_000).withColumn("key", F.lit(0))
    expected_size = skew.SAMPLES_PER_SLICE * skew.slice_count(df)
    assert (
        0.8 * expected_size
        < len(skew.sample_hot_rows(df, ["key"]))
        < 1.2 * expected_size
    )


@pytest.mark.parametrize(
    "limit, join", [(1 << 20, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_if_small(
    spark, as_on_a_cluster, tiny_dir, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(10).selectExpr("string(id) AS sku_id")
    skus_df = read_table(spark, tiny_dir, "dim_sku_info")
    assert join in get_executed_plan(
        joins.enrich(df, skus_df, "sku_id", {"name": "sku_name"})
    )


def test_lookup_with_input_of_unknown_size_is_not_broadcast(spark, tiny_dir):
    stored_df = read_table(spark, tiny_dir, "dim_base_province")
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), stored_df.schema
    )
    assert joins.is_small(stored_df)
    assert not joins.is_small(stored_df.union(unknown_size_df))


def test_messages_are_filtered_by_table_before_single_json_parse(spark, tiny_dir):
    dictionary_df = read_table(spark, tiny_dir, "base_dic")
    plan = get_executed_plan(
        carts.cart_additions(read_changes(spark, tiny_dir), dictionary_df)
    )
    assert plan.count("from_json(") == 1
    assert re.search(
        r'from_json\(.*Contains\(payload#\d+, "cart_info"\)', plan, re.DOTALL
    )
    assert "ReadSchema: struct<msg_id:bigint,payload:string>" in plan
    assert "Exchange hashpartitioning" not in plan


def test_report_uses_partial_aggregation_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(sessions.page_transitions(spark, tiny_dir))
    assert "partial_count" in plan.rpartition("Exchange hashpartitioning")[2]
    assert "Python" not in plan


def test_wide_order_join_uses_only_equi_joins(spark, as_on_a_cluster, tiny_dir):
    join_inputs = read_order_join_inputs(spark, tiny_dir, with_discounts=True)
    plan = get_executed_plan(build_wide_rows(join_inputs))
    assert plan.count("SortMergeJoin") == 3
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_outlier_key_does_not_widen_covering_ranges(spark, kind):
    keys_df = spark.range(800_000, 900_000).union(spark.range(123_456, 123_457))
    ranges = scopes.covering_ranges(keys_df.selectExpr(f"{kind}(id) AS id"), "id")
    assert len(ranges) <= scopes.MAX_RANGES
    assert sum(int(high) - int(low) + 1 for low, high in ranges) == 100_001


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize("id_name", ["msg_id", "other"])
def test_interval_join_distributes_hot_key(
    spark, as_on_a_cluster, setting, skewed, hot_side, id_name
):
    # Salt buckets are hash-partitioned, so with few partitions two of them may well collide.
    setting("shuffle.partitions", "200")
    hot_df = skewed.selectExpr(f"id AS {id_name}", "key", "0L AS hot_ts")
    sides = [hot_df, spark.range(50_000).selectExpr("id AS key", "1L AS calm_ts")]
    left, right = sides if hot_side == "left" else sides[::-1]
    time_range = joins.TimeRangeCondition(left.columns[-1], right.columns[-1], 2)
    joined_df = interval_join(
        left, right, ["key"], time_range, lateness=None, salts=NUM_JOIN_SALTS
    )
    assert get_largest_task_share(joined_df, id_name) < 0.15
    assert joined_df.count() == ROW_COUNT


def test_product_group_join_distributes_hot_sku(
    spark, as_on_a_cluster, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skus_df = spark.range(50_000).selectExpr("id", "id AS tm_id", "id AS category3_id")
    enriched_df = with_product_group(
        skewed.withColumnRenamed("key", "sku_id"), lambda _: skus_df
    )
    assert get_largest_task_share(enriched_df, "trademark_id") < 0.15


def send_customer_events(inbox, customer_indices):
    """Send login, order and payment events for synthetic customers, one every ten seconds."""
    views, changes = [], []
    for n in customer_indices:
        views.append(view(f"device {n * 7919 % 99991}", n * 10_000, uid=n, is_new="1"))
        row = dict.fromkeys(("id", "order_id", "user_id", "sku_id"), 100_000 + n)
        row |= {"source_type": "1", "payment_type": "1", "payment_status": "1602"}
        for table in ("order_info", "order_detail", "sku_info"):
            changes.append(insert(table, n * 10, **row))
        changes.append(update("payment_info", n * 10, {}, **row))
    inbox.send("topic_log", *views)
    inbox.send("topic_db", *changes)


@pytest.mark.slow
def test_rows_read_by_small_batch_do_not_scale_with_history_size(
    spark, setting, tmp_path
):
    # A range scan reads a page from each file in a directory, so keep the file counts equal.
    setting("shuffle.partitions", "1")
    job_names = (
        "log_split",
        "bounces",
        "login_window",
        "key_page_window",
        "wide_orders",
    )
    job_names += (
        "placed_lines",
        "paid_lines",
        "sku_window",
        "order_user_window",
        "line_enrichment",
    )

    def build_warehouse(history_size):
        inbox = Inbox(tmp_path / f"input-{history_size}")
        inbox.store("base_dic", ("1", "known"))
        send_customer_events(inbox, range(history_size))
        warehouse = catch_up(
            create_scratch_warehouse(spark, inbox.path),
            *catalog.resolve_stages(job_names),
        )
        late_customer_index = 250
        send_customer_events(
            inbox, [*range(history_size, history_size + 50), late_customer_index]
        )
        return warehouse

    def run_job(name, warehouse):
        query = catalog.JOBS[name](warehouse)
        query.awaitTermination()
        return str(query.runId)

    with ThreadPoolExecutor() as pool:
        warehouses = list(pool.map(build_warehouse, (3000, 30_000)))
        with rows_read_by_job_group(spark, tmp_path / "events") as rows_read:
            run_ids = {
                name: list(pool.map(partial(run_job, name), warehouses))
                for name in job_names
            }
    for name, (small_run_id, large_run_id) in run_ids.items():
        assert 0 < rows_read[large_run_id] < 1.5 * rows_read[small_run_id], name
