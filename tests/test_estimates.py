"""Tests for estimates with no SQL reference: sketches vs. exact values, models vs. holdout data."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptide.plans.models import holdout
from shoptide.plans.traffic import sketches
from shoptide.plans.traffic.log_split import start_page_log
from tests.support.compare import assert_same_rows
from tests.support.odd_shop import RandomMessageProducer
from tests.support.topics import search

pytestmark = pytest.mark.slow


@pytest.fixture(params=["sample", "odd rows", "no rows"])
def data_dir(request, medium_dir, inbox):
    if request.param == "odd rows":
        RandomMessageProducer(inbox, seed=2).deliver(500)
    return medium_dir if request.param == "sample" else inbox.path


def assert_beats_group_rate_baseline(predictions, examples):
    """Validate holdout predictions and, given enough data, compare log loss with the baseline.

    ``examples`` rows are ``(id, group, label, day)`` and ``predictions`` rows are
    ``(id, group, label, probability)``.
    """
    held_out_days = sorted({example[3] for example in examples})[
        -holdout.HOLDOUT_DAYS :
    ]
    training = [example for example in examples if example[3] not in held_out_days]
    held_out = [example[:3] for example in examples if example[3] in held_out_days]
    assert_same_rows([row[:3] for row in predictions], held_out)
    assert all(0 < row[3] < 1 for row in predictions)

    group_sizes = Counter(group for _, group, _, _ in training)
    positives = Counter(group for _, group, label, _ in training if label)

    def log_loss(predict):
        return -sum(
            math.log(predict(row) if row[2] else 1 - predict(row))
            for row in predictions
        )

    if min(len(training), len(held_out)) >= 1000:
        baseline_loss = log_loss(
            lambda row: (positives[row[1]] + 1) / (group_sizes[row[1]] + 2)
        )
        assert log_loss(lambda row: row[3]) < baseline_loss


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    days = [date(2025, 3, 1) + timedelta(2 * n) for n in range(8)]
    rows = [
        (day, colour, colour == "red")
        for day in days
        for colour in ("red", "blue", None)
    ]
    examples = spark.createDataFrame(rows, "dt date, colour string, hit boolean")
    flipped = examples.withColumn("hit", F.col("hit") != (F.col("dt") >= days[3]))
    scores = []
    for name, variant in (("plain", examples), ("flipped", flipped)):
        training, held_out = holdout.split_latest_days(variant)
        holdout.train(training, ["colour"], "hit", str(tmp_path / name))
        scores.append(
            holdout.score(held_out, str(tmp_path / name), "chance").drop("hit")
        )
    assert_same_rows(*scores)
