"""Remove passages that are exact or near duplicates of passages in an earlier document.

1. Compute compact windows for each text and link each window to the earliest one with the same
   signature. A passage shared by a million documents yields a million links rather than all pairs.
2. Merge overlapping or adjacent links with the same document pair and diagonal into an interval.
3. Fetch the words of both documents and verify them along the interval's entire diagonal. Each
   sufficiently long segment is evaluated on its own similarity.
4. The remaining text may duplicate any other document with the same signature, so index the
   shingles of all linked passages. A passage stays unresolved if earlier documents collectively
   contain enough of its shingles. This resolves boilerplate in new text without generating pairs.
5. Select probe shingles from each unresolved passage, rarest first, until the rest could not remove
   anything more. Verify their earliest occurrences first, then all occurrences for the passages
   that are still unresolved.
6. Index consecutive repeats of a word as a single run. Align it with the longest earlier run, and
   otherwise compare it only with sources that also contain one of its neighbours.
7. If a line forms a passage only together with a repeated word or phrase, compare it only with
   sources that contain both.

The document with the smallest ``doc_id`` keeps a passage; null ids sort last, and ties are broken
by text hash. Repeats within a document are kept. Rows with the same id and text are treated as one
document and get the same removals. Null, empty and short texts are unchanged, and empty input gives
empty output. Word comparison ignores ASCII case and differences in whitespace.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    argsort_hashes,
    mix,
    chunk_slices,
    concat_ranges,
    run_starts,
)
from shoptide.llm.columns import (
    DOC_KEY_COLUMNS,
    join_by_document_key,
    document_key,
    unique_column_name,
)
from shoptide.llm.compact_windows import CompactWindows
from shoptide.llm.scratch import SaveFn, workspace
from shoptide.llm.words import (
    chunk_batches,
    tokenize_words,
    text_chunk_slices,
    text_udf,
    utf8_bytes,
)
from shoptide.operators.joins import equi_join, has_few_rows
from shoptide.operators.ordered import (
    RunningAggregate,
    min_before,
    with_running_aggregates,
    sum_before,
)
from shoptide.operators.skew import (
    JoinSpec,
    find_hot_keys,
    salted_join,
    shuffled_lookup,
)
from shoptide.session import default_settings
from shoptide.sources.tables import read_table
from shoptide.storage import materialize

_SOURCE_KEY_COLUMNS = ("source_doc", "source_version")
# Windows are by far the largest table, so ``place`` packs a window's centre, the distance from its
# start to the centre, and its length into one number. The last two are less than the passage width.
_WINDOWS_SCHEMA = "doc long, version int, signature long, place long"
_RANGES_SCHEMA = "doc long, version int, start int, end int"
# Only a shingle's first run in a passage has an ``extent``: the distance to its last occurrence.
_SHINGLES_SCHEMA = "doc long, version int, is_open boolean, position int, shingle long, run int, extent int"
_SOURCE_RUN_COLUMNS = (
    *_SOURCE_KEY_COLUMNS,
    "source_position",
    "shingle",
    "source_run",
    "extent",
)
# ``holders`` counts a shingle's earlier occurrences, and ``passages`` the passages containing them.
_SEEN_RUN_COLUMNS = (
    "position",
    "shingle",
    "run",
    "holders",
    "passages",
    *_SOURCE_KEY_COLUMNS,
    "shift",
)
# A probe is a previously seen run. Its source must also match the ``needed`` shingle at a position
# from ``needed_first`` to ``needed_last``, with at most ``reach`` shingles between the two matches.
_REQUIRED_SHINGLE_COLUMNS = (
    "needed",
    "needed_passages",
    "needed_first",
    "needed_last",
    "reach",
)
_PROBES_SCHEMA = (
    "doc long, version int, position int, shingle long, run int, holders long, passages long, "
    "source_doc long, source_version int, shift int, "
    "needed long, needed_passages long, needed_first int, needed_last int, reach int"
)
_SPANS_TYPE = "array<struct<start:int,end:int>>"
_VERIFY_CHUNK_WORDS = 1 << 17
# Keep batches small: Python workers retain the memory allocated for their largest batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SOURCE_IS_EARLIER = "source_doc < doc OR source_doc = doc AND source_version < version"


def _compute_windows(
    batches: Iterator[pa.RecordBatch], method: CompactWindows
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        row, signature, centre, first, last = method.windows(
            tokenize_words(chunk["text"]).hashes
        )
        packed_position = (
            (centre * method.width + centre - first) * method.width + last - first
        )
        columns = [
            *[chunk[name].take(row) for name in DOC_KEY_COLUMNS],
            signature.view(np.int64),
            packed_position,
        ]
        yield pa.record_batch(columns, [*DOC_KEY_COLUMNS, "signature", "place"])


def _with_earliest_source(
    rows: DataFrame, key: str, place: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Drop the earliest row per ``key`` and add its document key and position to the other rows."""
    order_columns = [*DOC_KEY_COLUMNS, place]
    aggregated = with_running_aggregates(
        rows,
        [key],
        order_columns,
        earliest=min_before(F.struct(*order_columns)),
        **aggregates,
    )
    source_columns = {
        f"source_{name}": F.col("earliest")[name] for name in order_columns
    }
    return (
        aggregated.filter(F.col("earliest").isNotNull())
        .withColumns(source_columns)
        .drop("earliest")
    )


def _merge_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges with the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("is_apart", F.col("start") > previous_max_end)
        .withColumn("number", F.count_if("is_apart").over(window))
        .groupBy(*keys, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("number")
    )


def _collect_ranges_per_document(ranges: DataFrame, name: str) -> DataFrame:
    """Return one row per document, with a sorted array of its merged ranges."""
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name)
    return (
        _merge_ranges(ranges, DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_ranges)
    )


def _semi_join(rows: DataFrame, lookup: DataFrame, *conditions: Column) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``lookup`` on shared columns and ``conditions``."""
    join_keys = [name for name in lookup.columns if name in rows.columns]
    if has_few_rows(lookup):
        return equi_join(rows, F.broadcast(lookup), join_keys, "left_semi", *conditions)
    return shuffled_lookup(rows, lookup, join_keys, "left_semi", *conditions)


def _find_candidate_intervals(
    texts: DataFrame, method: CompactWindows, save: SaveFn
) -> DataFrame:
    """Find ``[start, end)`` ranges of passage starts that may match a source at offset ``shift``."""
    width = method.width
    width_squared = method.width**2
    start_sql = f"place div {width_squared} - place div {width} % {width}"
    with workspace(texts.sparkSession, "windows") as save_temporary:
        windows = save_temporary(
            texts.mapInArrow(partial(_compute_windows, method=method), _WINDOWS_SCHEMA)
        )
        links = _with_earliest_source(windows, "signature", "place").select(
            *DOC_KEY_COLUMNS,
            *_SOURCE_KEY_COLUMNS,
            F.expr(
                f"int(source_place div {width_squared} - place div {width_squared}) AS shift"
            ),
            F.expr(f"int({start_sql}) AS start"),
            F.expr(f"int({start_sql} + place % {width} + 1) AS end"),
        )
        return save(
            _merge_ranges(links, [*DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift"])
        )


def _word_hash_lists(texts: pa.Array) -> pa.Array:
    hashes = tokenize_words(texts).hashes
    return hashes.with_values(hashes.values.astype(np.int32)).to_arrow()


def _tokenize_candidates(
    intervals: DataFrame, texts: DataFrame, save: SaveFn
) -> DataFrame:
    """Return the hashed ``words`` and word count (``size``) of both documents of each interval."""
    candidate_keys = save(
        intervals.select(*DOC_KEY_COLUMNS)
        .union(intervals.select(*_SOURCE_KEY_COLUMNS))
        .distinct()
    )
    candidates = _semi_join(texts, candidate_keys).dropDuplicates(list(DOC_KEY_COLUMNS))
    words = candidates.select(
        *DOC_KEY_COLUMNS,
        text_udf(_word_hash_lists, "array<int>")("text").alias("words"),
    )
    return save(words.withColumn("size", F.size("words")))


def _chunk_by_word_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["size"].to_numpy(), _VERIFY_CHUNK_WORDS):
            yield batch[rows]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], method: CompactWindows, widen: bool
) -> Iterator[pa.RecordBatch]:
    for pairs in _chunk_by_word_count(batches):
        target, source, shifts = (
            Ragged.from_arrow(pairs[name]) for name in ("own", "other", "shifts")
        )
        target, source = target.shingles(method.shingle_words), source.shingles(
            method.shingle_words
        )
        rows, target_starts = shifts.rows(), pairs["own_start"].to_numpy()
        diagonals = (
            shifts.values + (target_starts - pairs["other_start"].to_numpy())[rows]
        )
        sizes = np.minimum(target.lengths(), source.lengths())
        if widen:
            chunks = chunk_slices(sizes[rows], _VERIFY_CHUNK_WORDS)
            nearby_shifts = [
                method.shifts_near(target, source, rows[chunk], diagonals[chunk])
                for chunk in chunks
            ]
            rows, diagonals = np.unique(np.hstack(nearby_shifts), axis=1)
        for chunk in chunk_slices(sizes[rows], _VERIFY_CHUNK_WORDS):
            row, *bounds = method.verify(target, source, rows[chunk], diagonals[chunk])
            keys = [pairs[name].take(row) for name in DOC_KEY_COLUMNS]
            bounds = [(bound + target_starts[row]).astype(np.int32) for bound in bounds]
            yield pa.record_batch([*keys, *bounds], [*DOC_KEY_COLUMNS, "start", "end"])


def _group_links_by_pair(links: DataFrame) -> DataFrame:
    """Return one row per document and earlier source, with their links' distinct ``shifts``."""
    shifts = F.collect_set("shift").alias("shifts")
    return (
        links.filter(_SOURCE_IS_EARLIER)
        .groupBy(*DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)
        .agg(shifts)
    )


def _verified(
    paired: DataFrame,
    words: DataFrame,
    method: CompactWindows,
    save: SaveFn,
    widen: bool = False,
) -> DataFrame:
    """Return the word ranges that match each pair's source at or near one of its ``shifts``.

    With ``widen``, also try the shifts of nearby matches, since an insertion may offset a probe.
    """
    pairs = save(
        paired.join(
            words.select(*DOC_KEY_COLUMNS, "size").hint("merge"), list(DOC_KEY_COLUMNS)
        )
    )
    targets = words.drop("size")
    sources = targets.toDF(*_SOURCE_KEY_COLUMNS, "words")
    if has_few_rows(pairs):
        targets = targets.join(
            F.broadcast(pairs.select(*DOC_KEY_COLUMNS)),
            list(DOC_KEY_COLUMNS),
            "left_semi",
        )
        sources = sources.join(
            F.broadcast(pairs.select(*_SOURCE_KEY_COLUMNS)),
            list(_SOURCE_KEY_COLUMNS),
            "left_semi",
        )
    targets = targets.hint("merge")
    sources = sources.hint("merge")
    hot_source_keys, hot_target_keys = find_hot_keys(
        JoinSpec(pairs, sources, _SOURCE_KEY_COLUMNS),
        JoinSpec(pairs, targets, DOC_KEY_COLUMNS),
    )

    # Shuffle each pair as a single row, with only the words reachable from any of its diagonals.
    max_drift = 2 * method.slack if widen else method.slack
    min_shift = F.array_min("shifts") - max_drift
    max_shift = F.array_max("shifts") + max_drift
    target_start = F.greatest(-max_shift, F.lit(0))
    source_start = F.greatest(min_shift, F.lit(0))
    source_words = F.slice(
        "words", source_start + 1, F.col("size") + max_shift - source_start
    )
    target_words = F.slice(
        "words",
        target_start + 1,
        source_start + F.size("other") - min_shift - target_start,
    )
    joined = salted_join(
        JoinSpec(pairs, sources, _SOURCE_KEY_COLUMNS), hot=hot_source_keys
    )
    with_source_words = joined.select(
        *DOC_KEY_COLUMNS, "shifts", source_words.alias("other"), *_SOURCE_KEY_COLUMNS
    )
    candidates = salted_join(
        JoinSpec(with_source_words, targets, DOC_KEY_COLUMNS), hot=hot_target_keys
    ).select(
        *DOC_KEY_COLUMNS,
        "shifts",
        target_words.alias("own"),
        "other",
        target_start.alias("own_start"),
        source_start.alias("other_start"),
    )
    with_size = candidates.withColumn("size", F.size("own") + F.size("other"))
    return with_size.mapInArrow(
        partial(_verify_candidates, method=method, widen=widen), _RANGES_SCHEMA
    )


def _run_extents(
    rows: np.ndarray,
    shingles: np.ndarray,
    positions: np.ndarray,
    run_lengths: np.ndarray,
) -> pa.Array:
    order = argsort_hashes(shingles ^ mix(rows))
    starts = run_starts(rows[order], shingles[order])
    first = order[starts]
    last = order[starts + np.diff(starts, append=len(order)) - 1]
    extents = np.full(len(order), -1, np.int32)
    extents[first] = positions[last] + run_lengths[last] - 1 - positions[first]
    return pa.array(extents, mask=extents < 0)


def _index_shingle_runs(
    batches: Iterator[pa.RecordBatch], method: CompactWindows
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_word_count(batches):
        shingles = Ragged.from_arrow(chunk["words"]).shingles(method.shingle_words)
        rows, passthrough_columns = shingles.rows(), [*DOC_KEY_COLUMNS, "is_open"]
        run_offsets = run_starts(rows, shingles.values)
        rows, run_lengths = rows[run_offsets], np.diff(
            run_offsets, append=len(rows)
        ).astype(np.int32)
        positions = (
            run_offsets - shingles.bounds[rows] + chunk["start"].to_numpy()[rows]
        )
        values = shingles.values[run_offsets]
        columns = [chunk[name].take(rows) for name in passthrough_columns]
        columns += [positions.astype(np.int32), values.view(np.int64), run_lengths]
        columns += [_run_extents(rows, values, run_offsets, run_lengths)]
        yield pa.record_batch(
            columns, [*passthrough_columns, "position", "shingle", "run", "extent"]
        )


def _linked_shingles(
    intervals: DataFrame, words: DataFrame, spans: DataFrame, method: CompactWindows
) -> DataFrame:
    """Return the shingle runs of all linked passages.

    A document is unresolved (``is_open``) unless one removed span covers all its linked passages.
    """
    passages = intervals.withColumn("end", F.col("end") + method.min_words - 1)
    is_resolved_sql = "exists(spans, s -> s.start <= linked[0].start AND s.end >= array_max(linked.end))"
    return (
        _collect_ranges_per_document(passages, "linked")
        .join(spans.hint("merge"), list(DOC_KEY_COLUMNS), "left")
        .withColumn("is_open", F.expr(f"{is_resolved_sql} IS NOT TRUE"))
        .join(words.hint("merge"), list(DOC_KEY_COLUMNS))
        .select(*DOC_KEY_COLUMNS, "is_open", "words", F.inline("linked"))
        .withColumn("size", F.expr("end - start"))
        .withColumn("words", F.expr("slice(words, start + 1, size)"))
        .mapInArrow(partial(_index_shingle_runs, method=method), _SHINGLES_SCHEMA)
    )


def _generate_probe_batches(
    batches: Iterator[pa.RecordBatch], method: CompactWindows
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_word_count(batches):
        bounds, seen_runs = (
            lengths_to_offsets(chunk["size"].to_numpy()),
            chunk["seen"].flatten(),
        )
        rows = np.repeat(
            np.arange(len(chunk)), chunk["seen"].value_lengths().to_numpy()
        )
        run_offsets = bounds[rows] + seen_runs.field("position").to_numpy()
        run_lengths = seen_runs.field("run").to_numpy()
        positions, (prior_counts, shingles) = concat_ranges(
            run_offsets, run_lengths
        ), np.zeros((2, bounds[-1]), np.int64)
        prior_counts[positions] = concat_ranges(
            seen_runs.field("holders").to_numpy(), run_lengths
        )
        shingles[positions] = np.repeat(
            seen_runs.field("shingle").to_numpy(), run_lengths
        )
        is_removed = np.zeros(bounds[-1], bool)
        for doc_start, doc_end, spans in zip(
            bounds, bounds[1:], chunk["spans"].to_pylist()
        ):
            for span in spans or ():
                is_removed[doc_start:doc_end][span["start"] : span["end"]] = True

        probes = []
        for row, start, end in zip(*method.stretches(Ragged(prior_counts > 0, bounds))):
            segment_start, segment_end = bounds[row] + start, bounds[row] + end
            if not is_removed[segment_start:segment_end].all():
                segment = slice(segment_start, segment_end - method.shingle_words + 1)
                pairs = method.probe_pairs(
                    shingles[segment],
                    prior_counts[segment],
                    is_removed[segment_start:segment_end],
                )
                probes += [(segment_start, *pair) for pair in pairs]
        segment_start, probe, first, last, max_gap = (
            np.array(probes, np.int64).reshape(-1, 5).T
        )
        probe_indices, required_indices = np.searchsorted(
            run_offsets, [segment_start + probe, segment_start + first]
        )
        start = segment_start - bounds[rows[probe_indices]]
        columns = [chunk[name].take(rows[probe_indices]) for name in DOC_KEY_COLUMNS]
        columns += seen_runs.take(probe_indices).flatten()
        columns += [
            seen_runs.field(name).take(required_indices)
            for name in ("shingle", "passages")
        ]
        columns += [
            column.astype(np.int32) for column in (start + first, start + last, max_gap)
        ]
        yield pa.record_batch(
            columns, [*DOC_KEY_COLUMNS, *_SEEN_RUN_COLUMNS, *_REQUIRED_SHINGLE_COLUMNS]
        )


def _find_seen_runs(shingles: DataFrame, method: CompactWindows) -> DataFrame:
    """Collect runs ``seen`` in earlier documents, per unresolved document with enough of them."""
    is_first = F.col("extent").isNotNull().cast("int")
    counts = {"holders": sum_before(F.col("run")), "passages": sum_before(is_first)}
    return (
        _with_earliest_source(shingles, "shingle", "position", **counts)
        .filter(F.col("is_open") & F.expr(_SOURCE_IS_EARLIER))
        .withColumn("shift", F.expr("source_position - position"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_SEEN_RUN_COLUMNS))).alias("seen"),
            F.max(F.col("position") + F.col("run") + method.shingle_words - 1).alias(
                "size"
            ),
            F.sum("run").alias("shingle_ct"),
        )
        .filter(F.col("shingle_ct") >= method.width - method.slack)
    )


def _select_probes(
    seen_runs: DataFrame, spans: DataFrame, method: CompactWindows
) -> DataFrame:
    """Select the runs whose occurrences cover every source that could add to the removed spans."""
    runs_with_spans = seen_runs.join(spans.hint("merge"), list(DOC_KEY_COLUMNS), "left")
    return runs_with_spans.mapInArrow(
        partial(_generate_probe_batches, method=method), _PROBES_SCHEMA
    )


def _align_longest_runs(
    probes: DataFrame, offered: DataFrame, method: CompactWindows, save: SaveFn
) -> DataFrame:
    """Return the shifts that tile each run of a word with that word's longest earlier run."""
    slack = method.slack
    earliest_source = F.min(F.struct(*_SOURCE_KEY_COLUMNS, "source_position")).alias(
        "source"
    )
    longest_first = Window.partitionBy("shingle").orderBy(F.desc("source_run"))
    long_runs = offered.filter(F.col("source_run") >= max(method.width - 2 * slack, 2))
    runs = long_runs.groupBy("shingle", "source_run").agg(earliest_source)
    longest_so_far = runs.withColumn(
        "record", F.min("source").over(longest_first)
    ).filter("source = record")
    last_offset_sql = f"run - source_run - {slack}"
    tiled_offsets_sql = f"array_append(sequence({slack}, {last_offset_sql}, source_run), {last_offset_sql})"
    offsets_sql = f"if({last_offset_sql} > {slack}, {tiled_offsets_sql}, array(int((run - source_run) div 2)))"
    return (
        probes.filter("run > 1 AND needed = shingle")
        .select(*DOC_KEY_COLUMNS, "position", "shingle", "run")
        .join(
            save(longest_so_far.select("shingle", "source_run", "source", "source.*")),
            "shingle",
        )
        .filter(_SOURCE_IS_EARLIER)
        .groupBy(*DOC_KEY_COLUMNS, "position", "run")
        .agg(F.max(F.struct("source_run", "source")).alias("longest"))
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            "run",
            "longest.source_run",
            "longest.source.*",
        )
        .withColumn("offset", F.explode(F.expr(offsets_sql)))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            *_SOURCE_KEY_COLUMNS,
            "source_position - position - offset AS shift",
        )
    )


def _find_source_runs(probes: DataFrame, offered: DataFrame, save: SaveFn) -> DataFrame:
    """Find earlier runs: all for probed shingles, the first per passage for required-only ones."""
    unpivot_sql = "stack(2, shingle, true, needed, false) AS (shingle, is_probed)"
    by_shingle = probes.selectExpr("doc", unpivot_sql).groupBy("shingle", "is_probed")
    is_candidate = F.expr(
        "source_doc <= last_doc AND (is_probed OR extent IS NOT NULL)"
    )
    return save(
        _semi_join(
            offered, save(by_shingle.agg(F.max("doc").alias("last_doc"))), is_candidate
        )
    )


def _join_required_shingles(
    probes: DataFrame, source_runs: DataFrame, slack: int
) -> DataFrame:
    """Join each run of a probed shingle (``held``) to its required shingle's range (``beside``).

    Each shingle pair is joined starting from the rarer one, to avoid fan-out on frequent shingles.
    The required shingle counts once per passage, however often it occurs there.
    """
    run_range_sql = "struct(source_position AS first, source_position + source_run - 1 AS last) AS held"
    extent_range_sql = (
        "struct(source_position AS first, source_position + extent AS last) AS beside"
    )
    probed = source_runs.selectExpr("shingle", *_SOURCE_KEY_COLUMNS, run_range_sql)
    required = source_runs.filter("extent IS NOT NULL").selectExpr(
        "shingle AS needed", *_SOURCE_KEY_COLUMNS, extent_range_sql
    )
    is_swapped = F.max("needed_passages") < F.max("passages")
    shingle_pairs = (
        probes.filter("needed != shingle")
        .groupBy("shingle", "needed")
        .agg(F.max("reach").alias("reach"), is_swapped.alias("is_swapped"))
    )
    single_matches = probed.selectExpr(
        "*", "shingle AS needed", "held AS beside", "0 AS gap"
    )
    probed = probed.hint("merge")
    required = required.hint("merge")
    by_probed = shingle_pairs.filter("NOT is_swapped").join(probed, "shingle")
    by_required = shingle_pairs.filter("is_swapped").join(required, "needed")
    gap = F.expr("greatest(held.first - beside.last, beside.first - held.last) - 1")
    pair_matches = (
        by_probed.join(required, ["needed", *_SOURCE_KEY_COLUMNS])
        .unionByName(by_required.join(probed, ["shingle", *_SOURCE_KEY_COLUMNS]))
        .withColumn("gap", gap)
        .filter(F.col("gap") <= F.col("reach") + 2 * slack)
    )
    return single_matches.union(pair_matches.select(single_matches.columns))


def _all_holders(
    probes: DataFrame, offered: DataFrame, slack: int, save: SaveFn
) -> DataFrame:
    """Pair each probe with all its sources, on diagonals that also match the ``needed`` shingle.

    Each pair of runs produces one joined row with a range of diagonals, regardless of run length.
    """
    matches = save(
        _join_required_shingles(probes, _find_source_runs(probes, offered, save), slack)
    )
    # Each of the two matches may deviate from the passage's diagonal by up to ``slack``.
    min_shift_sql = f"greatest(held.first - position - run + 1, beside.first - needed_last - {2 * slack})"
    max_shift_sql = (
        f"least(held.last - position, beside.last - needed_first + {2 * slack})"
    )
    diagonals_sql = "transform(collect_set(struct(low, high)), each -> sequence(each.low, each.high))"
    return (
        salted_join(
            JoinSpec(matches, probes.drop(*_SOURCE_KEY_COLUMNS), ["shingle", "needed"])
        )
        .filter(
            F.expr(_SOURCE_IS_EARLIER) & (F.col("gap") <= F.col("reach") + 2 * slack)
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            *_SOURCE_KEY_COLUMNS,
            f"{min_shift_sql} AS low",
            f"{max_shift_sql} AS high",
        )
        .filter("low <= high")
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)
        .agg(F.array_distinct(F.flatten(F.expr(diagonals_sql))).alias("shifts"))
    )


def _add_spans_from_other_sources(
    intervals: DataFrame,
    words: DataFrame,
    spans: DataFrame,
    method: CompactWindows,
    save: SaveFn,
) -> DataFrame:
    """Extend ``spans`` with duplicates of sources other than the earliest for each signature."""

    def add_verified_spans(
        spans: DataFrame, paired: DataFrame, widen: bool = False
    ) -> DataFrame:
        existing_ranges = spans.select(*DOC_KEY_COLUMNS, F.inline("spans"))
        return _collect_ranges_per_document(
            existing_ranges.union(_verified(paired, words, method, save, widen)),
            "spans",
        )

    shingles = save(_linked_shingles(intervals, words, spans, method))
    source_runs = shingles.drop("is_open").toDF(*_SOURCE_RUN_COLUMNS)
    seen_runs = save(_find_seen_runs(shingles, method))
    probes = save(_select_probes(seen_runs, spans, method))
    if probes.isEmpty():
        return spans
    run_links = _align_longest_runs(probes, source_runs, method, save)
    spans = save(
        add_verified_spans(
            spans,
            _group_links_by_pair(probes.select(run_links.columns).union(run_links)),
        )
    )

    unresolved_keys = save(probes.select(*DOC_KEY_COLUMNS).distinct())
    probes = save(_select_probes(_semi_join(seen_runs, unresolved_keys), spans, method))
    if probes.isEmpty():
        return spans
    return add_verified_spans(
        spans, _all_holders(probes, source_runs, method.slack, save), widen=True
    )


def _find_repeated_spans(documents: DataFrame, method: CompactWindows) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(*document_key(), F.col("text").alias("text"))
    with workspace(spark, "passages") as save, default_settings(
        spark, _SMALL_ARROW_BATCH_CONF
    ):
        intervals = _find_candidate_intervals(texts, method, save)
        words = _tokenize_candidates(intervals, texts, save)
        spans = save(
            _collect_ranges_per_document(
                _verified(_group_links_by_pair(intervals), words, method, save), "spans"
            )
        )
        return materialize(
            _add_spans_from_other_sources(intervals, words, spans, method, save),
            "spans",
        )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word ranges with their trailing whitespace, or leading whitespace at a text's end."""
    cleaned_texts: list[bytes | None] = []
    for rows in text_chunk_slices(texts):
        text, (words, starts, _) = utf8_bytes(texts[rows]), tokenize_words(texts[rows])
        for row, removed_spans in enumerate(spans[rows].to_pylist()):
            word_starts = starts[words.bounds[row] : words.bounds[row + 1]]
            word_bounds = np.append(word_starts, text.bounds[row + 1])
            offsets = [
                word_bounds[span[field]]
                for span in removed_spans or ()
                for field in ("start", "end")
            ]
            offsets = [text.bounds[row], *offsets, word_bounds[-1]]
            segments = [
                text.values[start:end].tobytes()
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            cleaned_texts.append(
                b"".join(segments) if segments[-1] else b"".join(segments).rstrip()
            )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())


def cut_repeated_passages(
    documents: DataFrame,
    method: CompactWindows = CompactWindows(),
    spans: str = "removed_spans",
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping every ``(doc_id, text, ...)`` row.

    The column named by ``spans`` lists the removed ``[start, end)`` ranges as 0-based word offsets.
    """
    joined, duplicates = join_by_document_key(
        documents, _find_repeated_spans(documents, method), fits=has_few_rows
    )
    # Mark the UDF nondeterministic, or Spark copies the call into downstream filters on the text
    # and starts a second Python worker.
    remove_spans_udf = F.arrow_udf(_remove_word_spans, "string").asNondeterministic()
    # Only send texts with spans to remove to Python.
    cleaned_text = remove_spans_udf(
        F.when(duplicates.isNotNull(), F.col("text")), duplicates.spans
    )
    updated_columns = {
        "text": F.when(duplicates.isNull(), F.col("text")).otherwise(cleaned_text),
        spans: F.coalesce(duplicates.spans, F.array().cast(_SPANS_TYPE)),
    }
    return joined.withColumns(updated_columns).drop(duplicates)


def drop_repeated_passages(
    documents: DataFrame, method: CompactWindows = CompactWindows()
) -> DataFrame:
    """Remove duplicate passages and drop rows that become empty, keeping the input columns."""
    spans_column = unique_column_name(documents, "spans")
    deduplicated = cut_repeated_passages(documents, method, spans_column)
    return deduplicated.filter(
        (F.size(spans_column) == 0) | (F.col("text") != "")
    ).drop(spans_column)


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's deduplicated text, removed spans and removed word count."""
    deduplicated = cut_repeated_passages(read_table(spark, sf_dir, "documents"))
    removed_words = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (F.size("removed_spans") > 0).alias("has_duplicate"),
        removed_words.cast("long").alias("removed_words"),
        "removed_spans",
        "text",
    )
