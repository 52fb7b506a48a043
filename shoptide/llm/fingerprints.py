"""A homomorphic multiset hash of a text's paragraphs, implemented as Spark expressions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the element-wise sum of these
vectors modulo 2**32. It is therefore independent of paragraph order, and a stored fingerprint can
be updated incrementally without reading the rest of the text.

A paragraph's lanes (vector elements) are signed 16-bit integers, leaving headroom before the sums
overflow. This makes the fingerprint a random projection of the paragraph counts, usable to estimate
similarity between texts. It resists accidental collisions, but not adversarial ones.

A paragraph is a non-empty line, and duplicates count each time. A null or empty text has no
paragraphs and an all-zero fingerprint. All functions operate on columns, so rows are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptide.llm.columns import let, null_to_empty

LANES = 128


def _wrap_to_int32(total: Column) -> Column:
    return F.shiftright(F.shiftleft(total, 32), 32).cast("int")


def _lane_sum(digests: Column, lane: Column) -> Column:
    def add_digest(total: Column, digest: Column) -> Column:
        return total + F.shiftright(F.xxhash64(lane, digest), 48)

    return F.aggregate(digests, F.lit(0).cast("long"), add_digest, _wrap_to_int32)


def fingerprint(text: Column | str, num_lanes: int = LANES) -> Column:
    """Compute a text's fingerprint as an array of ``num_lanes`` integers."""
    paragraphs = F.array_remove(F.split(null_to_empty(text), r"[\r\n]+"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    lane_ids = F.sequence(F.lit(1), F.lit(num_lanes))
    return let(
        digests,
        lambda hashes: F.transform(lane_ids, lambda lane: _lane_sum(hashes, lane)),
    )


def inserted(stored: Column, added: Column) -> Column:
    """Return ``stored`` updated for paragraphs with fingerprint ``added``, inserted anywhere."""
    return F.zip_with(stored, added, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract_fingerprint(stored: Column, removed: Column) -> Column:
    """Return ``stored`` updated for the deletion of paragraphs with fingerprint ``removed``."""
    return F.zip_with(stored, removed, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def estimate_jaccard(a: Column, b: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs from their fingerprints.

    Equal fingerprints give exactly 1. The standard error is about ``0.5 / sqrt(num_lanes)``.
    """

    def tanimoto(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        sum_of_squares = _dot(left, left) + _dot(right, right)
        ratio = let(_dot(left, right), lambda dot: dot / (sum_of_squares - dot))
        return F.when(left == right, 1.0).otherwise(F.greatest(ratio, F.lit(0.0)))

    return let(F.array(a, b), tanimoto)


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per lane."""
    unsigned = F.transform(lanes, lambda lane: F.pmod(lane.cast("long"), F.lit(2**32)))
    return F.lower(
        F.array_join(F.transform(unsigned, lambda n: F.lpad(F.hex(n), 8, "0")), "")
    )


def from_hex(text: Column | str) -> Column:
    hex_lanes = F.regexp_extract_all(text, F.lit(".{8}"), 0)
    return F.transform(
        hex_lanes, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("long"))
    )
