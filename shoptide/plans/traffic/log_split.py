"""Validate and repair the raw app log, then split it into one log per event type.

Record sections are passed through as JSON strings, so the logs preserve every field an app sends,
including unknown ones. Fractional numbers are quoted to preserve their original digits.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptide.functions.values import whole_number
from shoptide.operators.joins import union_by_name
from shoptide.operators.scopes import Transform
from shoptide.operators.skew import salted_lookup
from shoptide.plans.traffic import new_visitors
from shoptide.sources.app_log import SECTION_FIELDS, validate_log, part_schema
from shoptide.sources.envelope import (
    drop_compact_json_members,
    json_object,
    may_contain_json_string,
    drop_json_members,
)
from shoptide.sources.tables import string_columns_ddl
from shoptide.storage import cached, for_each_table, materialize
from shoptide.streaming.tables import AppendTable, RecordLog
from shoptide.streaming.warehouse import Warehouse, replay

# Fields added by the split. App fields with the same names are prefixed with an underscore.
METADATA_COLUMNS = ("msg_id", "pos")

PAGE_RECORD_SCHEMA = (
    f"msg_id bigint, {part_schema('common')}, {part_schema('page')}, ts bigint"
)

# An action uses its page view's timestamp instead of its own.
_ACTION_FIELDS = [name for name in SECTION_FIELDS["actions"] if name != "ts"]
_DEVICE_FIELDS = [f"common.{name}" for name in SECTION_FIELDS["common"]]
_PAGE_CONTEXT_FIELDS = [
    "common.mid",
    "common.uid",
    "common.ch",
    "common.is_new",
    "page.page_id",
    "page.last_page_id",
    "ts",
]


def _extract_raw_sections(messages: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Extract ``parts`` and ``other`` fields as JSON strings, or the payload of invalid records."""
    is_valid = F.col("fault").isNull()
    known_fields = [*SECTION_FIELDS, "ts"]
    raw_fields = F.when(is_valid, F.from_json("text", "map<string,string>"))
    has_unknown_fields = (
        F.size(F.array_except(F.map_keys("sent"), F.lit(known_fields))) > 0
    )
    return (
        validate_log(messages, "common.is_new")
        .withColumn("sent", raw_fields)
        .select(
            "msg_id",
            "fault",
            F.when(~is_valid, F.col("payload")).alias("payload"),
            "ts",
            "common.mid",
            new_visitors.claims_new().alias("claims_new"),
            *[F.col("sent")[part].alias(part) for part in parts],
            F.when(
                has_unknown_fields,
                drop_json_members(F.col("text"), known_fields, METADATA_COLUMNS),
            ).alias("other"),
        )
    )


def _build_full_records(
    records: DataFrame, is_wanted: str, parts: Sequence[str]
) -> DataFrame:
    fields = {name: F.col(name) for name in ("msg_id", *parts, "ts")}
    return records.filter(is_wanted).select(
        json_object(F.col("other"), **fields).alias("record")
    )


def _build_element_records(records: DataFrame, part: str) -> DataFrame:
    """Explode each page view's ``part`` array into records with a 1-based position.

    The view's context fields overwrite any element fields with the same names.
    """
    context_fields = ("common", "page", "ts")
    elements = F.posexplode(F.from_json(part, "array<string>")).alias(
        "index", "element"
    )
    record = json_object(
        drop_compact_json_members(F.col("element"), context_fields, METADATA_COLUMNS),
        msg_id=F.col("msg_id"),
        pos=F.col("index") + 1,
        **{name: F.col(name) for name in context_fields},
    )
    return (
        records.filter("start IS NULL")
        .select("*", elements)
        .select(record.alias("record"))
    )


def _build_error_records(records: DataFrame) -> DataFrame:
    record = json_object(
        drop_compact_json_members(F.col("err"), (), METADATA_COLUMNS),
        msg_id=F.col("msg_id"),
    )
    return records.filter("err IS NOT NULL").select(record.alias("record"))


@dataclass(frozen=True)
class OutputSpec:
    """An output log's record transform, required input sections and downstream read schema."""

    select: Transform
    parts: tuple[str, ...]
    schema: str


_LAUNCH_SECTIONS = ("common", "page", "start", "actions", "displays")

OUTPUTS = {
    "page": OutputSpec(
        partial(
            _build_full_records, is_wanted="start IS NULL", parts=("common", "page")
        ),
        ("common", "page", "start"),
        PAGE_RECORD_SCHEMA,
    ),
    "start": OutputSpec(
        partial(
            _build_full_records, is_wanted="start IS NOT NULL", parts=_LAUNCH_SECTIONS
        ),
        _LAUNCH_SECTIONS,
        ", ".join(
            [PAGE_RECORD_SCHEMA, *map(part_schema, ("start", "actions", "displays"))]
        ),
    ),
    "action": OutputSpec(
        partial(_build_element_records, part="actions"),
        ("common", "page", "start", "actions"),
        f"{PAGE_RECORD_SCHEMA}, pos int, {string_columns_ddl(*_ACTION_FIELDS)}",
    ),
    "display": OutputSpec(
        partial(_build_element_records, part="displays"),
        ("common", "page", "start", "displays"),
        f"{PAGE_RECORD_SCHEMA}, pos int, {string_columns_ddl(*SECTION_FIELDS['displays'])}",
    ),
    "error": OutputSpec(
        _build_error_records,
        ("err",),
        f"msg_id bigint, {string_columns_ddl(*SECTION_FIELDS['err'])}",
    ),
}


def traffic_log(warehouse: Warehouse, output: str) -> RecordLog:
    name = f"dwd_traffic_{output}_log"
    schema = OUTPUTS[output].schema
    return warehouse.layer(RecordLog, name, schema, file_format="json")


def page_log(warehouse: Warehouse) -> RecordLog:
    return traffic_log(warehouse, "page")


def dirty_log(warehouse: Warehouse) -> AppendTable:
    schema = "msg_id bigint, fault string, payload string"
    return warehouse.layer(
        AppendTable, "dwd_traffic_dirty_log", schema, file_format="json"
    )


def _repair_new_visitor_records(
    records: DataFrame, first_visit_dates: DataFrame
) -> DataFrame:
    """Return the records flagged as new, clearing the flag outside the device's first-visit day."""
    common = F.col("common")
    is_first_day = new_visitors.is_first_visit_day()
    flagged_new = salted_lookup(
        records.filter("claims_new"), first_visit_dates, ["mid"]
    )
    repaired = F.when(is_first_day, common).otherwise(
        new_visitors.clear_is_new_flag(common)
    )
    return flagged_new.withColumn("common", repaired).select(records.columns)


def start_log_split(
    warehouse: Warehouse,
    outputs: Sequence[str] = tuple(OUTPUTS),
    keep_dirty: bool = True,
    seeded: bool = False,
) -> StreamingQuery:
    """Start the query that splits ``topic_log`` into ``outputs`` and quarantines invalid messages.

    If ``seeded``, first-visit dates are seeded from the warehouse's device table. Rebuild that table
    from a log archive when the topic no longer retains each device's first message. The outputs and
    the seeding cannot be changed after the job's first start.
    """
    parts = sorted({part for name in outputs for part in OUTPUTS[name].parts})
    messages = warehouse.topic("topic_log")
    if parts == ["err"] and not keep_dirty:
        messages = messages.filter(may_contain_json_string("err"))
    stream_df = _extract_raw_sections(messages, parts)
    if "common" in parts:
        # Spark's keyed state adds first-visit dates to each batch, for that batch's devices only.
        seed = new_visitors.device_visit_table(warehouse).stream() if seeded else None
        valid_records = validate_log(messages, "common.is_new").filter("fault IS NULL")
        stream_df = union_by_name(
            stream_df, new_visitors.first_visits(valid_records, seed)
        )

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_output(name: str) -> None:
            if name in OUTPUTS:
                traffic_log(warehouse, name).append(
                    OUTPUTS[name].select(records), batch_id
                )
            else:
                dirty_log(warehouse).append(
                    batch_df.filter("fault IS NOT NULL"), batch_id
                )

        with cached(batch_df), ExitStack() as cleanup:
            records = batch_df.filter("msg_id IS NOT NULL AND fault IS NULL").drop(
                "first_visit_dt"
            )
            if "common" in parts:
                first_visit_dates = batch_df.filter("msg_id IS NULL").select(
                    "mid", "first_visit_dt"
                )
                repaired = _repair_new_visitor_records(
                    records, materialize(first_visit_dates, "first-visits")
                )
                if len(outputs) > 1:
                    cleanup.enter_context(cached(repaired))
                records = records.filter("NOT claims_new").union(repaired)
            for_each_table(
                warehouse.spark, write_output, [*outputs, *["dirty"] * keep_dirty]
            )

    return warehouse.each_batch("log_split", stream_df, split_batch, "update")


def start_page_log(warehouse: Warehouse) -> StreamingQuery:
    """Start the log split with only the page view output."""
    return start_log_split(warehouse, ["page"], keep_dirty=False)


def read_split_records(warehouse: Warehouse) -> DataFrame:
    """Return every record written by the split, tagged with its destination."""
    output_dfs = {name: traffic_log(warehouse, name).read() for name in OUTPUTS}
    output_dfs["dirty"] = dirty_log(warehouse).read()
    tagged_dfs = [
        df.selectExpr(
            f"'{dest}' AS dest",
            "msg_id",
            "pos" if "pos" in df.columns else "0 AS pos",
            *(["common.mid", "common.is_new", "ts"] if "common" in df.columns else []),
        )
        for dest, df in output_dfs.items()
    ]
    return union_by_name(*tagged_dfs)


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full split and return every output record, tagged with its destination."""
    return read_split_records(replay(spark, data_dir, start_log_split))


def _replay_output(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    job = partial(start_log_split, outputs=[output], keep_dirty=False)
    return traffic_log(replay(spark, data_dir, job), output).read()


def log_page_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned page views with the repaired new-visitor flag."""
    return _replay_output(spark, data_dir, "page").select(
        "msg_id",
        *_DEVICE_FIELDS,
        "page.page_id",
        "page.last_page_id",
        "page.item",
        "page.item_type",
        whole_number("page.during_time").alias("during_time"),
        "ts",
    )


def log_start_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app launches with the repaired new-visitor flag."""
    return _replay_output(spark, data_dir, "start").select(
        "msg_id",
        *_DEVICE_FIELDS,
        "start.entry",
        whole_number("start.loading_time").alias("loading_time"),
        "start.open_ad_id",
        whole_number("start.open_ad_ms").alias("open_ad_ms"),
        "ts",
    )


def log_action_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user action, with its page and device."""
    actions = _replay_output(spark, data_dir, "action")
    return actions.select("msg_id", "pos", *_ACTION_FIELDS, *_PAGE_CONTEXT_FIELDS)


def log_display_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item impression, with its page and device."""
    displays = _replay_output(spark, data_dir, "display")
    return displays.select(
        "msg_id", "pos", *SECTION_FIELDS["displays"], *_PAGE_CONTEXT_FIELDS
    )


def log_error_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors reported by app launches and page views."""
    return _replay_output(spark, data_dir, "error")
