"""Cluster near-duplicate documents using Order MinHash buckets, verified by banded alignment.

1. Exact duplicates collapse into one node, identified by a digest of the text.
2. Nodes that share a signature form a bucket. Each node is aligned only with its bucket's most
   central member, so a bucket of any size costs one alignment per member.
3. A bucket that still spans several components may contain undetected edges. Its nodes go through
   a prefix filter, which generates every cross-component pair that could reach the threshold.
   Buckets are never capped or expanded into all pairs.
4. The duplicate classes are the connected components of the verified edges.

Word comparison ignores ASCII case and differences in whitespace, so all null and blank texts form
one class. Duplicate rows are treated like any other exact duplicates. Each class is represented by
its smallest ``doc_id``, nulls last; ties between equal or null ids are broken by a hash of the
text. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.llm.alignment import TOLERANCE
from shoptide.llm.columns import (
    DOC_KEY_COLUMNS,
    join_by_document_key,
    document_key,
    null_to_empty,
    unique_column_name,
)
from shoptide.llm.order_minhash import OrderMinHash
from shoptide.llm.scratch import SaveFn, workspace
from shoptide.llm.words import text_udf
from shoptide.operators.components import connected_components
from shoptide.operators.skew import (
    JoinSpec,
    salted_join,
    salted_lookup,
    shuffled_lookup,
)
from shoptide.sources.tables import read_table
from shoptide.storage import materialize


def _node_id() -> Column:
    return F.unhex(F.substring(F.sha2(null_to_empty("text"), 256), 1, 32)).alias("node")


def _find_shared_buckets(sketches: DataFrame, save: SaveFn) -> DataFrame:
    """Return ``(node, bucket, members)`` for buckets with more than one node."""
    nodes = sketches.select("node", "sketch").dropDuplicates(["node"])
    entries = nodes.select("node", F.explode("sketch").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return save(salted_lookup(entries, save(bucket_sizes), ["bucket"], "inner"))


def _pair_with_bucket_leaders(buckets: DataFrame, save: SaveFn) -> DataFrame:
    """Pair each node ``b`` with the leaders ``a`` of its buckets.

    The leader is the member whose buckets have the largest total size. Among edited copies, this is
    the original or close to it, and therefore the member that most of the others resemble.
    """
    centrality = F.sum("members").over(Window.partitionBy("node"))
    leaders = (
        buckets.withColumn("company", centrality)
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).node.alias("a"))
    )
    with_leaders = salted_lookup(buckets, save(leaders), ["bucket"], "inner")
    return save(with_leaders.selectExpr("a", "node AS b").filter("a != b").distinct())


def _verified(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash, save: SaveFn
) -> DataFrame:
    with_b_text = save(
        shuffled_lookup(pairs, texts.toDF("b", "b_text"), ["b"], "inner")
    )
    text_pairs = shuffled_lookup(with_b_text, texts.toDF("a", "a_text"), ["a"], "inner")
    is_similar = text_udf(method.verify, "boolean")("a_text", "b_text")
    return (
        save(text_pairs.select("a", "b", is_similar.alias("similar")))
        .filter("similar")
        .drop("similar")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = salted_lookup(df, components, ["node"])
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_nodes(
    buckets: DataFrame, components: DataFrame, save: SaveFn
) -> DataFrame:
    """Return ``(node, component)`` for nodes in buckets with unverified cross-component pairs."""
    with_components = save(_with_component(buckets.filter("members > 2"), components))
    spans_components = (F.min("component") != F.max("component")).alias("divided")
    unresolved_buckets = (
        with_components.groupBy("bucket")
        .agg(spans_components)
        .filter("divided")
        .select("bucket")
    )
    unresolved_nodes = salted_lookup(
        with_components, save(unresolved_buckets), ["bucket"], "left_semi"
    )
    return unresolved_nodes.select("node", "component").distinct()


def _build_prefix_index(
    nodes: DataFrame, method: OrderMinHash, save: SaveFn
) -> DataFrame:
    """Index the shingles that could be the rarest one a node shares with a near duplicate.

    ``at_most`` is the shingle's rank within its node by descending frequency, an upper bound on the
    overlap. Frequent boilerplate falls outside the prefix unless the text contains little else.
    """
    shingles = text_udf(method.labelled_shingles, "array<long>")("text")
    shingled = nodes.select("node", "component", shingles.alias("shingles"))
    size = F.size("shingles").alias("size")
    shingle = F.explode_outer("shingles").alias("shingle")
    entries = save(shingled.select("node", "component", size, shingle))
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return save(
        salted_lookup(entries, save(shared_shingles), ["shingle"], "inner")
        .withColumn("at_most", F.row_number().over(frequency_window))
        .filter(F.col("at_most") >= method.threshold * F.col("size") - TOLERANCE)
        .drop("holders")
    )


def _find_prefix_candidate_pairs(
    prefixes: DataFrame, threshold: float, save: SaveFn
) -> DataFrame:
    """Return all cross-component pairs that could reach the threshold; ``a`` is the shorter text.

    Each ``b`` is first joined to one aggregate row per shingle, component and size, which avoids
    generating pairs within a large component.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap >= threshold / (1 + threshold) * total_size - TOLERANCE

    shorter = prefixes.filter(
        meets_threshold(F.col("at_most"), 2 * F.col("size"))
    ).selectExpr(
        "shingle",
        "component AS a_component",
        "size AS a_size",
        "at_most AS a_most",
        "node AS a",
    )
    group_keys = ["shingle", "a_component", "a_size"]
    overlap_bounds = save(
        shorter.groupBy(*group_keys).agg(F.max("a_most").alias("a_most"))
    )
    is_candidate = meets_threshold(
        F.least("a_most", "at_most"), F.col("a_size") + F.col("size")
    )
    joined = salted_join(JoinSpec(prefixes, overlap_bounds, ["shingle"]))
    probes = joined.filter("a_component != component AND a_size <= size").filter(
        is_candidate
    )
    pairs = salted_join(
        JoinSpec(save(probes.drop("a_most")), shorter, group_keys)
    ).filter(is_candidate)
    return save(pairs.selectExpr("a", "node AS b").distinct())


def _find_duplicate_components(
    documents: DataFrame, sketches: DataFrame, method: OrderMinHash, save: SaveFn
) -> DataFrame:
    """Return ``(node, component)`` for nodes that have a near duplicate."""
    buckets = _find_shared_buckets(sketches, save)
    candidate_nodes = save(buckets.select("node").distinct())
    candidate_docs = salted_lookup(
        documents.select(_node_id(), "text"), candidate_nodes, ["node"], "left_semi"
    )
    texts = save(candidate_docs.dropDuplicates(["node"]))

    leader_edges = _verified(
        _pair_with_bucket_leaders(buckets, save), texts, method, save
    )
    components = save(connected_components(leader_edges))

    prefixes = _build_prefix_index(
        _find_unresolved_nodes(buckets, components, save).join(texts, "node"),
        method,
        save,
    )
    prefix_edges = _verified(
        _find_prefix_candidate_pairs(prefixes, method.threshold, save),
        texts,
        method,
        save,
    )
    if prefix_edges.isEmpty():
        return components
    return save(
        connected_components(prefix_edges.union(components.select("node", "component")))
    )


def _assign_duplicate_classes(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the class of each document key with duplicates; ``leads`` flags the representative."""
    with workspace(documents.sparkSession, "near-duplicates") as save:
        sketch = text_udf(method.sketches, "array<long>")("text").alias("sketch")
        sketches = save(documents.select(*document_key(), "doc_id", _node_id(), sketch))
        components = _find_duplicate_components(documents, sketches, method, save)

        with_components = save(_with_component(sketches.drop("sketch"), components))
        classes = with_components.groupBy("component").agg(
            F.min(F.struct("doc", "node", "doc_id")).alias("first"),
            F.count("*").alias("class_size"),
        )
        duplicate_classes = save(classes.filter("class_size > 1"))
        members = salted_lookup(
            with_components, duplicate_classes, ["component"], "inner"
        )
        is_representative = F.expr("doc = first.doc AND node = first.node")
        classes_by_key = members.groupBy(*DOC_KEY_COLUMNS).agg(
            F.min("first.doc_id").alias("class_id"),
            F.max("class_size").alias("class_size"),
            F.max(is_representative).alias("leads"),
            (F.count("*") > 1).alias("repeated"),
        )
        return materialize(classes_by_key, "classes")


def label_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id`` and ``class_size`` (a row count) to every row of ``(doc_id, text, ...)``.

    ``class_id`` is the representative's ``doc_id``. Existing columns with these names are replaced.
    """
    joined, class_lookup = join_by_document_key(
        documents, _assign_duplicate_classes(documents, method)
    )
    class_columns = {
        "class_id": F.coalesce(class_lookup.class_id, "doc_id"),
        "class_size": F.coalesce(class_lookup.class_size, F.lit(1)),
    }
    return joined.withColumns(class_columns).drop(class_lookup)


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate to one row per near-duplicate class, preserving all columns."""
    classes = _assign_duplicate_classes(documents, method)
    joined, class_lookup = join_by_document_key(documents, classes)
    representatives = joined.filter(F.coalesce(class_lookup.leads, F.lit(True))).drop(
        class_lookup
    )
    if classes.filter("leads AND repeated").isEmpty():
        return representatives
    key_col = unique_column_name(representatives, "key")
    return (
        representatives.withColumn(key_col, F.struct(*document_key()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, flagging non-representative ids as duplicates."""
    return label_near_duplicates(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "class_id", "class_size", "NOT doc_id <=> class_id AS is_duplicate"
    )
