"""Test operators against brute-force Python implementations, with and without hot keys."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptide.operators import frequent, holds, ordered, scopes, skew
from shoptide.operators.components import connected_components
from shoptide.operators.joins import (
    LONG_MAX,
    LONG_MIN,
    TimeRangeCondition,
    enrich,
    with_code_name,
)
from shoptide.operators.latest import earliest_per_key, latest_per_key
from tests.support.compare import assert_same_rows


@pytest.fixture(params=["whole keys", "hot keys split"])
def either_way(request):
    if request.param == "hot keys split":
        request.getfixturevalue("tiny_slices")


def generate_skewed_keys(seed, count, hot_keys=("hot", None)):
    """Generate keys skewed towards ``hot_keys``; by default each gets about a third of the rows."""
    rng = Random(seed)
    return [rng.choice([*hot_keys, f"k{rng.randrange(30)}"]) for _ in range(count)]


def test_latest_and_earliest_keep_whole_rows_and_sort_null_lowest(spark):
    rows = [
        ("a", 1, None, "x"),
        ("a", 1, 0, None),
        ("a", None, 9, "y"),
        (None, 0, 0, "z"),
    ]
    df = spark.createDataFrame(rows, "key string, major int, minor int, value string")
    assert_same_rows(
        latest_per_key(df, ["key"], ["major", "minor"]), [rows[1], rows[3]]
    )
    assert_same_rows(
        earliest_per_key(df, ["key"], ["major", "minor"]), [rows[2], rows[3]]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, either_way, keys):
    rng = Random(2)
    rows = [
        (key, rng.randrange(-20, 20), serial, rng.choice([None, *range(9)]))
        for serial, key in enumerate(generate_skewed_keys(1, 600))
    ]
    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(rows, "key string, ts long, serial long, value long"),
        keys,
        ["ts", "serial"],
        total=ordered.sum_before(F.col("value")),
        first=ordered.min_before(F.col("ts")),
        previous=ordered.max_before(F.struct("ts", "serial")),
        next=ordered.min_after(F.struct("ts", "serial")),
    )

    def compute_expected(row):
        partition = [other for other in rows if not keys or other[0] == row[0]]
        preceding = [other for other in partition if other[1:3] < row[1:3]]
        values = [other[3] for other in preceding if other[3] is not None]
        return (
            *row,
            sum(values) if values else None,
            min((other[1] for other in preceding), default=None),
            max((other[1:3] for other in preceding), default=None),
            min(
                (other[1:3] for other in partition if other[1:3] > row[1:3]),
                default=None,
            ),
        )

    assert_same_rows(result_df, map(compute_expected, rows))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_bound_task_size_as_input_grows(
    spark, tiny_slices, monkeypatch, keys
):
    monkeypatch.setattr(skew, "TASK_BYTES", 100_000, raising=False)

    def get_max_task_rows(count):
        df = spark.range(count).selectExpr(
            "id", "id % 4 AS key", "repeat('x', 1000) AS text"
        )
        result_df = ordered.with_running_aggregates(
            df, keys, ["id"], ahead=ordered.sum_before(F.lit(1))
        )
        rows = result_df.select(
            "id", "ahead", F.spark_partition_id().alias("task")
        ).collect()
        assert sorted((row.id, row.ahead or 0) for row in rows) == [
            (n, n // 4 if keys else n) for n in range(count)
        ]
        return max(Counter(row.task for row in rows).values())

    assert max(get_max_task_rows(1000), get_max_task_rows(6000)) < 450


def test_as_of_join(spark, either_way):
    rows = list(zip(generate_skewed_keys(3, 400), range(400)))
    events = [row for row in rows if row[1] % 7]
    versions = [(key, ts, f"v{ts}") for key, ts in rows if not ts % 7]
    joined = ordered.as_of_join(
        spark.createDataFrame(events, "key string, at long"),
        spark.createDataFrame(versions, "key string, at long, name string"),
        ["key"],
        "at",
        "version",
    )

    def lookup_as_of(key, ts):
        names = [
            name
            for other, valid_from, name in versions
            if key and other == key and valid_from < ts
        ]
        return key, ts, names[-1] if names else None

    assert_same_rows(
        joined.select("key", "at", "version.name"),
        [lookup_as_of(*row) for row in events],
    )


def make_join_sides(spark, left, right, time_range=None):
    left_df = spark.createDataFrame(left, "key string, a long")
    right_df = spark.createDataFrame(right, "key string, b long")
    return skew.JoinSpec(left_df, right_df, ["key"], time_range)


def nested_loop_join(left, right, how, condition):
    for row in left:
        matches = [
            (*row, *other[1:]) for other in right if row[0] and condition(row, other)
        ]
        if how != "left_anti":
            yield from matches
        if how != "inner" and not matches:
            yield row if how == "left_anti" else (*row, None)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join(spark, either_way, how):
    left = list(
        zip(generate_skewed_keys(4, 400, ["both", "left", "alone", None]), range(400))
    )
    right = list(
        zip(generate_skewed_keys(5, 100, ["both", "k1"]) + ["left", None], range(102))
    )
    joined = skew.salted_join(make_join_sides(spark, left, right), how)
    assert_same_rows(
        joined, nested_loop_join(left, right, how, lambda a, b: a[0] == b[0])
    )


def test_salted_lookup(spark, either_way):
    rows = list(zip(generate_skewed_keys(4, 400), range(400)))
    lookup = [("hot", 1), ("k1", 2), (None, 3)]
    joined = skew.salted_lookup(
        spark.createDataFrame(rows, "key string, a long"),
        spark.createDataFrame(lookup, "key string, b long"),
        ["key"],
    )
    assert_same_rows(
        joined, nested_loop_join(rows, lookup, "left", lambda a, b: a[0] == b[0])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 3])
def test_salted_join_with_time_range(spark, either_way, how, limit):
    rng = Random(6)
    times = [*range(-30, 30), None, LONG_MIN, LONG_MIN + 3, LONG_MAX, LONG_MAX - 3]
    left, right = (
        [(key, rng.choice(times)) for key in generate_skewed_keys(seed, 250)]
        for seed in (7, 8)
    )
    # Add duplicates on the left, right and both sides, plus rows inside and outside the time range.
    left += [("left", 0), ("both", 0)] * 60 + [("right", ts) for ts in range(-8, 8)]
    right += [("right", 0), ("both", 0)] * 60 + [("left", ts) for ts in range(-8, 8)]
    joined = skew.salted_join(
        make_join_sides(spark, left, right, TimeRangeCondition("a", "b", limit)), how
    )

    def matches_within_range(a, b):
        return a[0] == b[0] and None not in (a[1], b[1]) and abs(a[1] - b[1]) <= limit

    assert_same_rows(joined, nested_loop_join(left, right, how, matches_within_range))


def test_code_lookup_drops_unmatched_rows_but_enrich_keeps_them(spark):
    df = spark.createDataFrame([("1",), ("01",), ("2",), (None,)], "key string")
    lookup = spark.createDataFrame(
        [("1", "one"), ("2", None)], "id string, name string"
    )
    matched = [("1", "one"), ("2", None)]
    assert_same_rows(
        with_code_name(df, lookup.toDF("dic_code", "dic_name"), "key", "n"), matched
    )
    all_rows = [*matched, ("01", None), (None, None)]
    assert_same_rows(enrich(df, lookup, "key", {"n": "name"}), all_rows)


def test_key_range_and_recency_filters(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), ("c", 9), (None, 1), (None, None)]
    stored_df = spark.createDataFrame(rows, "key string, at long")
    batch_df = spark.createDataFrame(
        [rows[0], rows[0], rows[3], rows[5]], stored_df.schema
    )
    filter_by_batch_keys = scopes.key_filter(batch_df, ["key", "at"])
    assert_same_rows(filter_by_batch_keys(stored_df), [rows[0], rows[3], rows[5]])
    assert_same_rows(scopes.key_filter(batch_df.limit(0), ["key"])(stored_df), [])
    assert_same_rows(
        scopes.range_filter([(4, 7)], "at", margin=2)(stored_df), [rows[1], rows[3]]
    )
    assert_same_rows(scopes.recency_filter("at", 7)(stored_df), [rows[1], rows[3]])


@pytest.mark.parametrize("max_walked", [1000, 10])
def test_with_holds_assigns_hold_number_and_start_time(
    spark, tiny_slices, monkeypatch, max_walked
):
    monkeypatch.setattr(holds, "MAX_WALKED_EVENTS", max_walked)
    events = {
        "dense": range(0, 300, 2),
        "ragged": sorted(Random(9).sample(range(900), 150)),
        "edges": [0, 4, 5, 10, 14, 20],
        "single": [-7],
    }
    expected = []
    for key, timestamps in events.items():
        hold_starts = []
        for ts in timestamps:
            if not hold_starts or ts - hold_starts[-1] >= 5:
                hold_starts.append(ts)
            expected.append((key, ts, len(hold_starts), hold_starts[-1]))
    df = spark.createDataFrame([row[:2] for row in expected], "key string, at long")
    assert_same_rows(holds.with_holds(df, ["key"], 5), expected)


def test_connected_components(spark, either_way):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)]
    members = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (
        members.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    expected = [[*range(301)], [*range(1000, 1200)], [2000, 2001], [3000]]
    assert sorted(nodes for _, nodes in components) == expected
    assert all(component in nodes for component, nodes in components)


def test_frequent_items_respect_error_bound_and_capacity(spark):
    rng = Random(10)
    capacity = 10
    exact_counts = Counter()
    summary = spark.createDataFrame([], frequent.SUMMARY_SCHEMA)
    for batch in range(4):
        # The heavy hitter changes halfway through, and infrequent items never repeat across batches.
        counts = {f"heavy{batch // 2}": 150, "steady": 40}
        counts |= {f"light{batch}-{n}": rng.randint(1, 6) for n in range(40)}
        exact_counts.update(counts)
        batch_df = spark.createDataFrame(
            list(counts.items()), "item string, count long"
        )
        merged = frequent.merge_frequent_items(summary, batch_df, capacity).collect()
        summary = spark.createDataFrame(merged, frequent.SUMMARY_SCHEMA)

        bounds = {row.item: row.lower_bound for row in merged}
        max_error = exact_counts.total() / (capacity + 1)
        assert len(merged) <= capacity + 1
        assert {row.total for row in merged} == {exact_counts.total()}
        assert all(
            0 <= count - bounds.get(item, 0) <= max_error
            for item, count in exact_counts.items()
        )
