"""Detect and remove benchmark contamination in a corpus using only native Spark expressions.

Texts are tokenised into words: A-Z are lower-cased, and non-alphanumeric ASCII characters act as
separators. A benchmark item's windows are its n-grams of ``window_words`` words, or the whole item
if it is shorter. The window hashes are broadcast, every position of every document is probed, and
each hit is verified word by word. If the benchmark is too large to broadcast, a fixed-size Bloom
filter is broadcast instead, and only the positions that pass it are shuffled for verification.

A null text has no words, and an item without words has no windows. A null item id is treated as "".
An empty benchmark produces no hits, and an empty corpus produces no rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.columns import (
    DOC_KEY_COLUMNS,
    join_by_document_key,
    document_key,
    let,
    null_to_empty,
)
from shoptide.operators.skew import JoinSpec, salted_join
from shoptide.sources.tables import read_table
from shoptide.storage import materialize

WINDOW_WORDS = 10
# Memory limit for the broadcast windows, or for the Bloom filter that replaces them.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Size of one Bloom filter block (a single long) when stored as a row of a broadcast table.
_BLOCK_BYTES = 64
_BITS_PER_WINDOW = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All of ASCII except letters and digits.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def normalised_words(text: Column | str) -> Column:
    lowered = F.translate(null_to_empty(text), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATOR_CHARS}]+"), 0)


def _window_hash(start: Column, length: int) -> Column:
    """Hash up to ``length`` elements of the ``words`` column, beginning at ``start``."""
    return F.xxhash64(*[F.get("words", start + offset) for offset in range(length)])


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        null_to_empty(F.col("item_id").cast("string")).alias("item_id"),
        normalised_words("text").alias("words"),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            _window_hash(F.col("start"), window_words).alias("window_hash"),
            F.slice("words", F.col("start") + 1, window_words).alias("window"),
        )
        .distinct()
    )


def _is_first_position() -> Column:
    """Match a document's first position, always kept so clean documents need no second scan."""
    return F.coalesce("start", F.lit(0)) == 0


def _bloom_block_bits(hash_col: str) -> Column:
    """Return a hash's bitmask within its block, using six of its high bits per bit position."""
    shifts = [
        f"int(({hash_col} >> {58 - 6 * n}) & 63)" for n in range(_BITS_PER_WINDOW)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))


def _apply_bloom_filter(
    probes: DataFrame, windows: DataFrame, num_blocks: int
) -> DataFrame:
    """Prefilter probes with a Bloom filter of the windows, allowing a few false positives."""
    bloom = windows.groupBy(
        F.pmod("window_hash", F.lit(num_blocks)).alias("block")
    ).agg(F.bit_or(_bloom_block_bits("window_hash")).alias("bits"))
    joined = probes.join(
        F.broadcast(bloom), F.pmod("hash", F.lit(num_blocks)) == bloom.block, "left"
    )
    mask = _bloom_block_bits("hash")
    return joined.filter(
        (mask.bitwiseAND(F.col("bits")) == mask) | _is_first_position()
    )


def _join_benchmark_windows(
    positions: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Join each ``start`` in ``words`` to the matching benchmark windows and their ``item_id``."""
    row_bytes = (
        96
        + 16 * F.size("window")
        + F.octet_length(F.concat_ws("", "item_id", "window"))
    )
    lengths, estimated_bytes = windows.agg(
        F.collect_set(F.size("window")), F.sum(row_bytes)
    ).first()
    start, lengths = F.col("start"), sorted(lengths) or [1]
    hashes = F.array(*[_window_hash(start, length) for length in lengths])
    probes = positions.select("*", F.posexplode(hashes).alias("kind", "hash"))
    doc_window = F.slice("words", start + 1, F.lit(lengths)[F.col("kind")])
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        same_hash = F.col("hash") == F.col("window_hash")
        # One operand references both sides, so this is not a join key and only runs on hash hits.
        same_words = F.slice(doc_window, 1, F.size("window")) == F.col("window")
        joined = probes.join(F.broadcast(windows), same_hash & same_words, "left")
    else:
        candidates = _apply_bloom_filter(
            probes, windows, max(max_broadcast_bytes // _BLOCK_BYTES, 1)
        )
        projected = candidates.select(
            *DOC_KEY_COLUMNS, "doc_id", "n_words", "start", doc_window.alias("window")
        )
        joined = salted_join(
            JoinSpec(materialize(projected, "suspects"), windows, ["window"]), "left"
        )
    return joined.filter(F.col("item_id").isNotNull() | _is_first_position())


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Scan documents ``(doc_id, text)`` once for windows from the benchmark ``(item_id, text)``.

    Returns one row per document with its key, ``doc_id``, ``n_words``, ``hit_words`` (zero-based
    positions of all words in a matched window) and ``item_ids`` (sorted strings). Rows with the
    same id and text count as one document. Other columns are ignored.
    """
    positions = documents.select(
        *document_key(), "doc_id", normalised_words("text").alias("words")
    ).select(
        "*",
        F.size("words").alias("n_words"),
        F.posexplode_outer("words").alias("start", "word"),
    )
    joined = _join_benchmark_windows(
        positions,
        _build_benchmark_windows(benchmark, window_words),
        max_broadcast_bytes,
    )

    is_hit = F.col("item_id").isNotNull()
    span = F.when(
        is_hit, F.struct("start", (F.col("start") + F.size("window") - 1).alias("last"))
    )
    hit_positions = F.flatten(
        F.transform(F.collect_set(span), lambda s: F.sequence(s.start, s.last))
    )
    return joined.groupBy(*DOC_KEY_COLUMNS, "doc_id", "n_words").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, Column]:
    # Blank the ids so a prompt shared by all items is deduplicated instead of repeated per item.
    without_ids = benchmark.withColumn("item_id", F.lit(""))
    contaminated = find_overlap(documents, without_ids, window_words).filter(
        F.size("item_ids") > 0
    )
    return join_by_document_key(
        documents,
        materialize(contaminated.select(*DOC_KEY_COLUMNS, "hit_words"), "contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all columns and duplicate rows."""
    joined, hits = _with_hits(documents, benchmark, window_words)
    return joined.filter(hits.isNull()).drop(hits)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``.

    All rows and columns are preserved.
    """
    joined, hits = _with_hits(documents, benchmark, window_words)

    def remove_hit_tokens(tokens: Column) -> Column:
        clean_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), hits.hit_words
        )
        return F.array_join(
            F.transform(clean_positions, lambda position: tokens[position]), ""
        )

    prefix = F.regexp_extract("text", f"^[{_SEPARATOR_CHARS}]*", 0)
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*"), 0
    )
    text = F.when(hits.isNull(), F.col("text")).otherwise(
        F.concat(prefix, let(tokens, remove_hit_tokens))
    )
    return joined.withColumn("text", text).drop(hits)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark, and which items they match."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlap(documents, benchmark).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
