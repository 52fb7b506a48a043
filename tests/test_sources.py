"""Reading messages. All payloads, the corrupted ones included, are made up for the tests."""

import json
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shoptide.operators import joins
from shoptide.plans.members import interactions, registrations
from shoptide.sources import app_log, changes, jdbc, kafka, tables
from shoptide.sources.envelope import (
    drop_compact_json_members,
    json_object,
    quote_decimals,
)
from shoptide.streaming.export import start_export
from shoptide.streaming.warehouse import catch_up
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.topics import delete, insert, format_shop_time, update


def messages(spark, payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "msg_id long, payload string"
    )


def test_log_messages_are_valid_or_rejected_with_reason(spark):
    valid = [
        '{"common":{"mid":""},"ts":0}',
        '{"common":{"mid":1},"ts":"1234567890123"}',
    ]
    rejected = {
        **dict.fromkeys([None, "", "  "], "empty"),
        **dict.fromkeys(
            ["\t", "null", "[]", "1", "text", '{"common":{"mid":"a"},'], "malformed"
        ),
        **dict.fromkeys(
            [f"[{valid[0]}]", "{'common':{'mid':'a'},'ts':1}"], "malformed"
        ),
        **dict.fromkeys(["{}", '{"common":{"mid":null},"ts":1}'], "incomplete"),
        '{"common":{"mid":"a"},"ts":12345678901234}': "incomplete",
        '{"common":{"mid":"a"},"ts":1.0}': "incomplete",
    }
    messages_df = messages(spark, [*valid, *rejected])
    assert (
        dict(
            app_log.get_rejected_records(messages_df)
            .select("payload", "reason")
            .collect()
        )
        == rejected
    )
    assert_same_rows(
        app_log.get_valid_records(messages_df).select("msg_id"), [(0,), (1,)]
    )


def test_rejects_bootstrap_markers_but_accepts_bootstrap_inserts(spark):
    reasons = {
        '{"table":"t","type":"bootstrap-start","ts":1}': "marker",
        '{"table":"t","type":"bootstrap-complete"}': "incomplete",
        '{"table":"t","type":"insert","ts":12345678901}': "incomplete",
        '{"table":"t","type":"insert","ts":1,"data":[1]}': "malformed",
    }
    messages_df = messages(
        spark, ['{"table":"t","type":"bootstrap-insert","ts":1}', *reasons]
    )
    assert (
        dict(
            changes.get_rejected_changes(messages_df)
            .select("payload", "reason")
            .collect()
        )
        == reasons
    )
    assert_same_rows(
        changes.get_valid_changes(messages_df).select("msg_id"), [(0,), (1,)]
    )


def test_parses_only_requested_log_fields(spark):
    records_df = app_log.get_valid_records(
        messages(spark, []), "common.uid", "err", "displays.item"
    )
    assert dict(records_df.dtypes) == {
        "msg_id": "bigint",
        "ts": "bigint",
        "common": "struct<mid:string,uid:string>",
        "start": "struct<entry:string>",
        "err": "struct<error_code:string,msg:string>",
        "displays": "array<struct<item:string>>",
    }


def test_preserves_number_formatting(spark):
    row = '{"a":395.90,"b" : -0.000100 ,"c":99999999999999.99,"d":7,"e":true,"f":null}'
    messages_df = messages(
        spark, ['{"table":"t","type":"insert","ts":1,"data":' + row + "}"]
    )
    assert changes.get_valid_changes(messages_df).first().data == {
        "a": "395.90",
        "b": "-0.000100",
        "c": "99999999999999.99",
        "d": "7",
        "e": "true",
        "f": None,
    }


def test_preserves_numbers_of_any_length_and_notation(spark):
    numbers = ["1." + "0" * 300, "-0", "1.50e3", "2E-1"]
    row = ",".join(f'"{n}"{" " * 30}:{number}' for n, number in enumerate(numbers))
    padding = json.dumps({str(n): 'a\\"1.0,' for n in range(20_000)})
    payload = f'{{"old":{padding},"table":"t","type":"insert","ts":1,"data":{{{row}}}}}'
    parsed_data = changes.get_valid_changes(messages(spark, [payload])).first().data
    assert [parsed_data[str(n)] for n in range(len(numbers))] == numbers


def test_quotes_single_number_in_any_notation_and_position(spark):
    templates = ['{"a":%s}', '{"a":%s,"b":1}', '{"a":[%s]}', '{"a": %s \n}']
    cases = [
        (template, n)
        for template in templates
        for n in ("2.10", "-0", "1e3", "1E+3", "-1.5e-3")
    ]
    messages_df = messages(spark, [template % number for template, number in cases])
    quoted = [
        row[0] for row in messages_df.select(quote_decimals(F.col("payload"))).collect()
    ]
    assert quoted == [template % f'"{number}"' for template, number in cases]


def test_drops_only_top_level_json_members(spark):
    expected = {
        '{"a":1,"ts":2}': {"a": 1},
        '{"ts":2,"a":1}': {"a": 1},
        '{"ts":2}': {},
        '{"a":1,"ts":"2"}': {"a": 1},
        '{"a":{"b":1,"ts":2}}': {"a": {"b": 1, "ts": 2}},
        r'{"a,\"ts":2}': {'a,"ts': 2},
        '{"pos":1,"ts":2}': {"_pos": 1},
    }
    rebuilt_json = json_object(
        drop_compact_json_members(F.col("payload"), ["ts"], ["pos"])
    )
    actual = messages(spark, expected).select("payload", rebuilt_json).collect()
    assert {payload: json.loads(text) for payload, text in actual} == expected


@pytest.mark.parametrize("separators", [(",", ":"), (", ", ": ")])
def test_quote_decimals_leaves_strings_unchanged(spark, separators):
    texts = [":1.50,", '":1.50,', 'a":1.50}', "a:1.50,", '\\":1.50,', '{"nested":1.50}']
    payloads = [
        json.dumps({"a": text, "b": [text, text]}, separators=separators)
        for text in texts
    ]
    quoted_df = messages(spark, payloads).select(quote_decimals(F.col("payload")))
    assert [row[0] for row in quoted_df.collect()] == payloads


@pytest.mark.parametrize(
    "table, written", [("cart", r"cart"), ("a/b", r"a\/b"), ("", "")]
)
def test_filter_by_table_matches_escaped_names(spark, table, written):
    messages_df = messages(
        spark, ['{"table":"' + written + '","type":"insert","ts":1}', insert("x", 0)]
    )
    assert (
        changes.filter_by_table(changes.get_valid_changes(messages_df), table).count()
        == 1
    )


def test_status_transition_requires_column_to_change(spark):
    old_values = [{"status": "1"}, {"status": None}, {"other": "1"}, None]
    updates = [
        update("t", 0, old, status=code)
        for old in old_values
        for code in ("1005", 1005, "10050")
    ]
    transitions_df = changes.filter_status_transitions(
        changes.get_valid_changes(messages(spark, updates)), "t", "status", "1005"
    )
    assert_same_rows(transitions_df.select("msg_id"), [(0,), (1,)])


def test_messages_are_not_shuffled_before_parsing(spark, medium_dir):
    assert "Exchange" not in get_executed_plan(
        app_log.read_records(spark, medium_dir).filter("ts = 0")
    )


def test_kafka_message_ids_increase_within_partition(spark):
    now = datetime(2025, 3, 3)
    records_df = spark.createDataFrame(
        [
            (b"k", b"first", 1, 0, now),
            (None, b"other", 0, 0, now),
            (b"k", None, 1, 1, now),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages_df = kafka.to_messages(records_df)
    first, other, second = messages_df.collect()
    assert messages_df.dtypes == spark.createDataFrame([], tables.MESSAGE_SCHEMA).dtypes
    assert other.msg_id != first.msg_id < second.msg_id
    assert (first.msg_key, first.payload, second.payload) == ("k", "first", None)


def test_kafka_source_limits_offsets_per_trigger(warehouse):
    session = Mock()
    broker = "kafka://broker.invalid:9092"
    replace(warehouse, spark=session, input=broker, max_messages_per_batch=7).topic(
        "topic_db"
    )
    assert session.readStream.load.call_args.kwargs["maxOffsetsPerTrigger"] == 7


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Return the JDBC URL of an in-memory Derby database in the test JVM; no port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_jdbc_dictionary_is_reloaded_on_each_run(spark, warehouse, inbox, database):
    schema = "dic_code int, dic_name string, parent_code int, create_time date, operate_time date"
    warehouse = replace(warehouse, lookups=database)
    for name in ("good", "great"):
        dictionary_df = spark.createDataFrame([(1201, name, None, None, None)], schema)
        dictionary_df.write.jdbc(database, "base_dic", mode="overwrite")
        inbox.send("topic_db", insert("comment_info", 0, appraise="1201"))
        catch_up(warehouse, interactions.start_reviews)
    names_df = interactions.review_log(warehouse).read().select("appraise_name")
    assert_same_rows(names_df, [("good",), ("great",)])


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (1000, False)])
def test_jdbc_lookup_is_broadcast_only_if_small(
    spark, database, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    provinces_df = spark.range(0, 20, 1, 1).selectExpr("id", "id AS name")
    provinces_df.write.jdbc(database, "dim_base_province")
    lookup_df = jdbc.read_lookup(spark, database, "dim_base_province")
    enriched_df = joins.enrich(
        lookup_df.checkpoint().toDF("key", "own"), lookup_df, "key", {"name": "name"}
    )
    plan = enriched_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("rightHint=(strategy=broadcast)" in plan) == is_broadcast


def test_jdbc_export_writes_each_summary_version(spark, warehouse, inbox, database):
    table = registrations.registration_table(warehouse)
    jobs = (registrations.start_registrations, registrations.start_registration_window)
    for user_id in (1, 2):
        inbox.send(
            "topic_db",
            insert("user_info", 0, id=user_id, create_time=format_shop_time(user_id)),
        )
        catch_up(warehouse, *jobs, lambda _: start_export(warehouse, table, database))
    versions_df = spark.read.jdbc(database, table.name)
    assert versions_df.columns == ["stt", "edt", "register_ct", "ts"]
    assert [row.register_ct for row in versions_df.orderBy("ts").collect()] == [1, 2]


def test_jdbc_export_rejects_detail_layer(warehouse):
    with pytest.raises(ValueError, match="summaries"):
        start_export(warehouse, interactions.review_log(warehouse), "jdbc:any")
