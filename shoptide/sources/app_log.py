"""The app's tracking log: launches and page views, with their actions, displays and errors.

Parsing dominates the cost of log jobs, so callers request only what they need, either a whole
section (``"page"``) or a single field (``"common.uid"``), and the parser skips the rest.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.values import epoch
from shoptide.sources.envelope import fault, quote_decimals, with_parsed_json
from shoptide.sources.tables import read_table, string_columns_ddl

MILLIS_DIGITS = 13

# The sections of a record and the fields that jobs use, all of which are read as strings.
SECTION_FIELDS = {
    "common": ("mid", "uid", "ar", "ch", "vc", "os", "md", "ba", "is_new"),
    "start": ("entry", "loading_time", "open_ad_id", "open_ad_ms"),
    "page": ("page_id", "last_page_id", "item", "item_type", "during_time"),
    "actions": ("action_id", "item", "item_type", "ts"),
    "displays": ("display_type", "item", "item_type", "pos_id"),
    "err": ("error_code", "msg"),
}
_ARRAY_SECTIONS = ("actions", "displays")
# Always parsed, to detect incomplete records and distinguish launches from page views.
_REQUIRED_FIELDS = ("common.mid", "start.entry")


def part_schema(part: str, wanted: Collection[str] | None = None) -> str:
    """Return the DDL schema of one record section, limited to the ``wanted`` fields if given."""
    field_names = [
        name for name in SECTION_FIELDS[part] if wanted is None or name in wanted
    ]
    struct_ddl = f"struct<{string_columns_ddl(*field_names)}>"
    return (
        f"{part} array<{struct_ddl}>"
        if part in _ARRAY_SECTIONS
        else f"{part} {struct_ddl}"
    )


def _group_fields_by_section(field_paths: Iterable[str]) -> dict[str, set[str]]:
    fields_by_section = defaultdict(set)
    for path in field_paths:
        section, _, name = path.partition(".")
        fields_by_section[section].update([name] if name else SECTION_FIELDS[section])
    return fields_by_section


def parse_log(messages: DataFrame, *field_paths: str) -> DataFrame:
    """Parse each message into ``fault``, ``ts``, ``common``, ``start`` and the requested sections.

    ``text`` holds the payload as passed to the parser, with its decimals quoted.
    """
    fields_by_section = _group_fields_by_section([*_REQUIRED_FIELDS, *field_paths])
    schema = ", ".join(
        part_schema(section, names) for section, names in fields_by_section.items()
    )
    ts = epoch("doc.ts", MILLIS_DIGITS)
    quoted = messages.withColumn("text", quote_decimals(F.col("payload")))
    return with_parsed_json(quoted, f"{schema}, ts string", "text").select(
        "msg_id",
        "payload",
        "text",
        fault(F.col("doc.common.mid").isNull() | ts.isNull()),
        ts.alias("ts"),
        *[f"doc.{section}" for section in fields_by_section],
    )


def validate_log(messages: DataFrame, *field_paths: str) -> DataFrame:
    """Parse like :func:`parse_log`, but also flag unrequested sections of the wrong type."""
    return parse_log(
        messages,
        *[f"{section}.{names[0]}" for section, names in SECTION_FIELDS.items()],
        *field_paths,
    )


def get_valid_records(messages: DataFrame, *field_paths: str) -> DataFrame:
    """Return the well-formed records that have a device ID and an event time."""
    return (
        parse_log(messages, *field_paths)
        .filter("fault IS NULL")
        .drop("fault", "payload", "text")
    )


def get_rejected_records(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with the rejection ``reason``."""
    rejected = validate_log(messages).filter("fault IS NOT NULL")
    return rejected.selectExpr("msg_id", "fault AS reason", "payload")


def filter_page_views(records: DataFrame) -> DataFrame:
    """Return all non-launch records as page views, including those without a ``page``."""
    return records.filter("start IS NULL").drop("start")


def read_records(spark: SparkSession, folder: str, *field_paths: str) -> DataFrame:
    return get_valid_records(read_table(spark, folder, "topic_log"), *field_paths)


def read_views(spark: SparkSession, folder: str, *field_paths: str) -> DataFrame:
    """Read all page views in the log, with the uncorrected ``is_new`` reported by the app."""
    return filter_page_views(read_records(spark, folder, *field_paths))


def explode_section(page_views: DataFrame, part: str) -> DataFrame:
    """Explode an array section into ``element`` and a 1-based ``pos``, keeping the view context."""
    exploded = page_views.select("*", F.posexplode(part).alias("pos", "element"))
    return exploded.withColumn("pos", F.col("pos") + 1).drop(*_ARRAY_SECTIONS, "err")


def is_session_start() -> Column:
    """True for a page view with no previous page."""
    return F.col("page.last_page_id").isNull()


def is_product_view() -> Column:
    """True for a view of a product page; ``page.item`` is then the SKU."""
    return F.expr("page.page_id = 'good_detail' AND page.item_type = 'sku_id'")
