from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from shoptide.functions import clock, values
from tests.support.topics import DAY_MS, T0_MS


def assert_maps(spark, function, cases, input_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {input_type}"
    )
    assert dict(input_df.select("given", function(F.col("given"))).collect()) == cases


def test_day_starts_at_midnight_in_shop_timezone(spark):
    cases = {
        T0_MS - 1: date(2025, 3, 2),
        T0_MS: date(2025, 3, 3),
        0: date(1970, 1, 1),
        None: None,
    }
    assert_maps(spark, clock.day_of_millis, cases, "long")


def test_start_of_day_returns_local_midnight(spark):
    cases = {T0_MS: T0_MS, T0_MS + DAY_MS - 1: T0_MS, T0_MS - 1: T0_MS - DAY_MS}
    assert_maps(
        spark,
        lambda ts: clock.start_of_day_millis(clock.day_of_millis(ts)),
        cases,
        "long",
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    def get_bounds(millis):
        return F.array(*clock.window_bounds(clock.window_start(millis)))

    cases = {
        T0_MS - 1: ["2025-03-02 23:59:50", "2025-03-03 00:00:00"],
        T0_MS: ["2025-03-03 00:00:00", "2025-03-03 00:00:10"],
        -1: ["1970-01-01 07:59:50", "1970-01-01 08:00:00"],
    }
    assert_maps(spark, get_bounds, cases, "long")


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2025-02-30 00:00:00",
        "2025-03-03",
        "2025-3-3 0:00:00",
        "2025-03-03 24:00:00",
    ]
    invalid += ["2025-03-03 00:00:00\n", "2025-03-03T00:00:00", "", None]
    cases = {"2025-03-03 00:00:01": T0_MS + 1000, **dict.fromkeys(invalid)}
    assert_maps(spark, clock.millis_of_text, cases)


def test_timestamps_round_trip_during_session_timezone_dst_gap(spark):
    cases = {text: text for text in ("2025-03-09 02:30:00", "2025-03-09 15:30:00")}
    assert_maps(
        spark, lambda text: clock.format_local_time(clock.millis_of_text(text)), cases
    )


def test_utc_timestamps_drop_trailing_zeros_and_round_trip(spark):
    cases = {
        55_000: "1970-01-01 00:00:55Z",
        55_500: "1970-01-01 00:00:55.5Z",
        55_510: "1970-01-01 00:00:55.51Z",
    }
    assert_maps(
        spark,
        lambda millis: clock.format_utc_time(F.timestamp_millis(millis)),
        cases,
        "long",
    )
    assert_maps(
        spark, clock.millis_of_utc_text, {text: ms for ms, text in cases.items()}
    )


def test_whole_number_accepts_only_32_bit_integers(spark):
    cases = {"7": 7, "-7": -7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["2147483648", "1.0", "n/a", "", None])
    assert_maps(spark, values.whole_number, cases)


def test_amount_rounds_half_up_to_cents(spark):
    cases = {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "2.344": Decimal("2.34"),
    }
    cases |= dict.fromkeys(["100000000000000", "NaN", "n/a", "", None])
    assert_maps(spark, values.amount, cases)


def test_epoch_accepts_only_ascii_digits_up_to_max_length(spark):
    cases = {
        "0": 0,
        "007": 7,
        **dict.fromkeys(["1234", "-1", "+1", " 1", "1\n", "１", ""]),
    }
    assert_maps(spark, lambda text: values.epoch(text, max_digits=3), cases)
