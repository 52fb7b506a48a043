"""Identity resolution: group devices and accounts that appear together in the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.values import sum_or_zero
from shoptide.operators.components import connected_components
from shoptide.operators.skew import salted_lookup
from shoptide.sources.app_log import read_records
from shoptide.storage import materialize

MAX_USERS_PER_DEVICE = 10


def resolve_identity_groups(
    records: DataFrame, max_users: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Return each device's identity group, with the group's device and user counts.

    A device with more than ``max_users`` accounts, such as a shop terminal or a placeholder ID, is
    treated as shared. It stays in its own group to avoid merging unrelated users.
    """
    device_accounts = materialize(
        records.select("common.mid", "common.uid").distinct(), "device-accounts"
    )
    devices = device_accounts.groupBy("mid").agg(
        (F.count("uid") > max_users).alias("is_shared")
    )
    links = salted_lookup(
        device_accounts.dropna(), devices.filter("is_shared"), ["mid"], "left_anti"
    )
    links = materialize(links, "links")

    # Represent each account by its minimum device ID. This gives a device-only graph, with edges
    # only for accounts that have more than one device.
    accounts = links.groupBy("uid").agg(F.min("mid").alias("home"))
    edges = salted_lookup(links, accounts, ["uid"]).selectExpr("mid AS a", "home AS b")
    components = connected_components(
        materialize(edges.filter("a != b"), "device-edges")
    )
    members = materialize(
        devices.join(components.withColumnRenamed("node", "mid"), "mid", "left")
        .join(accounts.groupBy(F.col("home").alias("mid")).count(), "mid", "left")
        .withColumn("component", F.coalesce("component", "mid")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("mid").alias("group_id"),
        F.count("*").alias("device_ct"),
        sum_or_zero("count").alias("user_ct"),
    )
    device_groups = salted_lookup(members, groups, ["component"])
    return device_groups.select("mid", "group_id", "device_ct", "user_ct", "is_shared")


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link devices through shared accounts, so that device and user counts can be reconciled."""
    return resolve_identity_groups(read_records(spark, data_dir, "common.uid"))
