"""Product hierarchy: each SKU has an SPU (product family), a trademark and three category levels.

An id with no matching dimension row is preserved, and its attributes and parent levels are null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.joins import enrich
from shoptide.operators.skew import salted_lookup
from shoptide.plans.dimensions.store import current_dimensions
from shoptide.sources.tables import LookupReader, string_columns_ddl
from shoptide.streaming.tables import SnapshotTable
from shoptide.streaming.warehouse import Warehouse, create_scratch_warehouse

# Maps each foreign key, in join order, to its dimension table and the columns to select.
DIMENSION_LOOKUPS = {
    "spu_id": ("dim_spu_info", {"spu_name": "spu_name"}),
    "trademark_id": ("dim_base_trademark", {"trademark_name": "tm_name"}),
    "category3_id": (
        "dim_base_category3",
        {"category3_name": "name", "category2_id": "category2_id"},
    ),
    "category2_id": (
        "dim_base_category2",
        {"category2_name": "name", "category1_id": "category1_id"},
    ),
    "category1_id": ("dim_base_category1", {"category1_name": "name"}),
}
HIERARCHY_LEVELS = ("sku", "spu", "trademark", "category1", "category2", "category3")
WIDE_SKU_COLUMNS = [
    f"{level}_{suffix}" for level in HIERARCHY_LEVELS for suffix in ("id", "name")
]


def with_product_group(facts_df: DataFrame, read_dimension: LookupReader) -> DataFrame:
    """Add the ``trademark_id`` and ``category3_id`` of each fact's SKU, or nulls if unmatched.

    Handles skew from bestselling SKUs. ``facts_df`` may be scanned more than once.
    """
    skus_df = read_dimension("dim_sku_info")
    product_groups_df = skus_df.selectExpr(
        "id AS sku_id", "tm_id AS trademark_id", "category3_id"
    )
    return salted_lookup(facts_df, product_groups_df, ["sku_id"])


def with_hierarchy(df: DataFrame, read_dimension: LookupReader) -> DataFrame:
    """Join the dimension for each product id present; ``is_complete`` is true if all matched."""
    df = df.withColumn("is_complete", F.lit(True))
    for join_key, (table, columns) in DIMENSION_LOOKUPS.items():
        if join_key in df.columns:
            df = (
                enrich(
                    df, read_dimension(table), join_key, {**columns, "found_id": "id"}
                )
                .withColumn(
                    "is_complete", F.expr("is_complete AND found_id IS NOT NULL")
                )
                .drop("found_id")
            )
    return df


def wide_skus(read_dimension: LookupReader) -> DataFrame:
    skus_df = read_dimension("dim_sku_info").selectExpr(
        "id AS sku_id", "sku_name", "spu_id", "tm_id AS trademark_id", "category3_id"
    )
    return with_hierarchy(skus_df, read_dimension).select(
        *WIDE_SKU_COLUMNS, "is_complete"
    )


def wide_sku_table(warehouse: Warehouse) -> SnapshotTable:
    schema = f"{string_columns_ddl(*WIDE_SKU_COLUMNS)}, is_complete boolean"
    return warehouse.layer(SnapshotTable, "dim_sku_wide", schema, keys=["sku_id"])


def rebuild_wide_skus(warehouse: Warehouse) -> DataFrame:
    """Rebuild the denormalized SKU table so that readers need one lookup instead of six."""
    return wide_sku_table(warehouse).rebuild(wide_skus(current_dimensions(warehouse)))


def sku_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per SKU with the id and name of each hierarchy level."""
    return rebuild_wide_skus(create_scratch_warehouse(spark, data_dir))
