"""Tests for the field inventory of the output logs."""

import pytest

from shoptide.plans.quality.log_fields import log_field_inventory
from tests.support.compare import get_executed_plan
from tests.support.topics import record


def counts(inventory):
    return {
        row.field_path: (row.record_ct, row.value_ct) for row in inventory.collect()
    }


@pytest.mark.slow
def test_flat_record_values_are_shuffled_only_once(spark, inbox):
    items = [7, "7", "{}", "[1]", [1], [2], None]
    inbox.send("topic_log", *[record("a", 0, page={"extra": item}) for item in items])
    inventory = log_field_inventory(spark, inbox.path)
    assert counts(inventory) == {
        "common.mid": (7, 1),
        "ts": (7, 1),
        "page.extra": (6, 3),
    }
    shuffles = [
        line
        for line in get_executed_plan(inventory).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("text" in line for line in shuffles)


@pytest.mark.slow
def test_values_are_deduplicated_across_nested_and_dotted_paths(spark, inbox):
    pages = [
        {"x.y.z": 1},
        {"x": {"y": {"z": "1"}}},
        {"x": {"y.z": 2, "empty": {}, "none": None}},
    ]
    inbox.send("topic_log", *[record("a", 0, page=page) for page in pages])
    inventory = log_field_inventory(spark, inbox.path)
    assert counts(inventory) == {
        "common.mid": (3, 1),
        "ts": (3, 1),
        "page.x.y.z": (3, 2),
    }
