"""Parse typed values from message strings. Invalid input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(16,2)"
TOTAL_TYPE = "decimal(38,2)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def whole_number(text: Column | str) -> Column:
    """Parse a quantity or duration as a 32-bit int, then widen to long so sums cannot overflow."""
    return as_column(text).try_cast("int").cast("long")


def amount(text: Column | str) -> Column:
    """Parse a monetary amount, rounding half up to two decimal places."""
    return as_column(text).try_cast(AMOUNT_TYPE)


def epoch(text: Column | str, max_digits: int) -> Column:
    """Parse a digits-only epoch timestamp of at most ``max_digits`` digits.

    Besides digits, the cast accepts only a sign or padding. Both occur only at the ends, so
    checking the first and last characters is enough, and cheaper than a regex on every message.
    """
    text = as_column(text)
    first_is_digit, last_is_digit = (
        F.substring(text, pos, 1).between("0", "9") for pos in (1, -1)
    )
    return F.when(
        first_is_digit & last_is_digit & (F.octet_length(text) <= max_digits),
        text.try_cast("long"),
    )


def safe_partition_value(text: Column | str) -> Column:
    """Sanitize a name for use as a partition value: keep simple identifiers and hash the rest.

    A name that the file system rejects, e.g. for its length, would permanently block the job.
    """
    text = as_column(text)
    is_safe = text.rlike(r"^[A-Za-z]\w{0,99}\z")
    return F.when(is_safe, text).otherwise(F.concat(F.lit("md5-"), F.md5(text)))


def total(amounts: Column | str) -> Column:
    """Sum monetary amounts exactly, returning zero if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(numbers: Column | str) -> Column:
    """Sum integers, returning zero if there are none."""
    return F.coalesce(F.sum(numbers), F.lit(0))


def safe_divide(part: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding, returning null if the divisor is zero."""
    return F.try_divide(
        as_column(part).cast("double"), as_column(divisor).cast("double")
    )
