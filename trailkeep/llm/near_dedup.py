"""Near-duplicate detection using locality-sensitive hashing (LSH) on min-max signatures.

Texts that share a band fall into the same bucket. Buckets are never capped or exploded into pairs:

1. Exact duplicates are collapsed into one text.
2. The most central text in a bucket is its hub. Each text is compared only with its best hub, which
   becomes its leader if they match. This resolves even a huge cluster of near-duplicates in linear
   time.
3. A bucket whose texts have different leaders is unresolved. Texts with too many unique shingles
   cannot match any other and are pruned. This empties the buckets caused by a common passage.
4. The remaining texts are compared in tiles of bounded size: texts that do not share the hub's
   leader against all texts. Each tile emits a spanning forest of its matches.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.llm.components import smallest_reachable
from trailkeep.llm.distinct import NULL_ID_SENTINEL, DistinctTexts
from trailkeep.llm.expressions import text_or_empty
from trailkeep.llm.lanes import salted_left_join, with_salted_aggregates
from trailkeep.llm.shingles import JaccardMatcher, MinMaxHasher
from trailkeep.llm.tasks import to_python_values, text_udf
from trailkeep.session import get_shuffle_partitions
from trailkeep.sources.folders import interim_tables

# Approximate size limits for a block (one side of a tile).
_BLOCK_SHINGLES = 500_000
_BLOCK_TEXTS = 1000
# Blocks shrink, down to this size, while there are fewer tiles than tasks.
_SMALL_BLOCK_TEXTS = 100


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-7,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and a ``kept`` flag.

    Words are split on ASCII whitespace, with A to Z lowercased. A document's shingle set is its
    distinct n-grams of ``shingle_words`` words, or a single shingle if it has fewer words. Two
    documents match if the Jaccard similarity of their full sets is at least ``threshold``. There
    are no false positives, and the false negative rate is at most about ``miss_rate``. Each
    connected component is identified by its smallest ``doc_id``, and that document is kept.

    A text that is null or has no words matches nothing. A null ``doc_id`` sorts last, so
    ``component_id`` is null only if every id in the component is null. Duplicate rows get the same
    result. Texts are never truncated, and empty input produces empty output.
    """
    texts, roots = _group_near_duplicates(docs, threshold, shingle_words, miss_rate)
    return texts.annotate(
        _shingle_counts(texts).join(roots, "text_id", "left"), _membership
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-7,
) -> DataFrame:
    """Keep exactly one row per component found by :func:`find_near_duplicates`, adding no columns.

    The row with the smallest ``doc_id`` is kept; ties between rows with identical text are broken
    arbitrarily. Texts with no words belong to no component and are always kept.
    """
    texts, roots = _group_near_duplicates(docs, threshold, shingle_words, miss_rate)
    deduplicated = texts.first_rows(
        _shingle_counts(texts).join(roots, "text_id", "left_anti")
    )
    return deduplicated.unionByName(docs.filter(~text_or_empty().rlike(r"\S")))


def _group_near_duplicates(
    docs: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> tuple[DistinctTexts, DataFrame]:
    """Return the distinct texts and a mapping from each non-root text to its component ``root``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    matcher = JaccardMatcher(Fraction(threshold).limit_denominator(), shingle_words)
    hasher = MinMaxHasher(threshold, miss_rate)

    def min_max_bands(text: str) -> tuple[int, np.ndarray]:
        shingles = matcher.shingles(text)
        return len(shingles), hasher.band_keys(shingles)

    sketch_udf = text_udf(min_max_bands, "size long, bands array<long>")
    texts = DistinctTexts.of(docs, sketch_udf(text_or_empty()))
    with interim_tables() as checkpoint:
        bucketed = checkpoint(_filter_shared_buckets(texts.table))
        candidates = checkpoint(texts.with_text(_with_hubs(bucketed)))
        assignments = checkpoint(_assign_leaders(candidates, matcher))
        unresolved = checkpoint(
            _filter_unresolved_buckets(assignments, candidates).join(
                _shingle_counts(texts), "text_id"
            )
        )
        remaining = checkpoint(_prune_low_overlap_texts(unresolved, matcher))
        edges = assignments.select("text_id", "leader").union(
            _find_tile_edges(remaining, matcher)
        )
        return texts, smallest_reachable(edges).toDF("text_id", "root")


def _shingle_counts(texts: DistinctTexts) -> DataFrame:
    """Return the ``size`` of each non-empty shingle set."""
    return texts.table.select("text_id", "features.size").filter(F.col("size") > 0)


def _membership(finding: Column) -> Column:
    doc_id = F.col("doc_id")
    root = F.coalesce(finding["root"], finding["text_id"])
    component = F.when(finding.isNull(), doc_id).otherwise(
        F.nullif(root["first_id"], F.lit(NULL_ID_SENTINEL))
    )
    return F.struct(
        F.coalesce(finding["size"], F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(doc_id).alias("kept"),
    )


def _filter_shared_buckets(table: DataFrame) -> DataFrame:
    """Return one row per text and bucket, excluding singleton buckets.

    ``remoteness`` is the negated total size of a text's shared buckets, so lower is more central.
    """
    bands = table.select("text_id", F.explode("features.bands").alias("band"))
    shared = with_salted_aggregates(
        bands, "band", "text_id", F.col("texts") > 1, texts=F.count("*")
    )
    centrality = F.sum("texts").over(Window.partitionBy("text_id"))
    return shared.select("text_id", "band", (-centrality).alias("remoteness"))


def _with_hubs(members: DataFrame) -> DataFrame:
    """Return one row per text with its buckets' ``hubs`` and the most central one, ``best_hub``."""
    return (
        with_salted_aggregates(
            members, "band", "text_id", hub=F.min(F.struct("remoteness", "text_id"))
        )
        .groupBy("text_id")
        .agg(
            F.collect_set("hub.text_id").alias("hubs"),
            F.min("hub")["text_id"].alias("best_hub"),
        )
    )


def _assign_leaders(candidates: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Assign each text a ``leader``: its best hub if they match, otherwise itself."""
    is_hub = F.col("text_id") == F.col("best_hub")
    hub_texts = candidates.select("text_id", "text").toDF("best_hub", "hub_text")
    pairs = salted_left_join(
        candidates.filter(~is_hub), hub_texts, "best_hub", "text_id"
    )
    is_match = text_udf(matcher.are_alike, "boolean")("text", "hub_text")
    leader = F.when(is_match, F.col("best_hub")).otherwise(F.col("text_id"))
    assigned = pairs.select("text_id", "hubs", "best_hub", leader.alias("leader"))
    return assigned.union(
        candidates.filter(is_hub).select("text_id", "hubs", "best_hub", "text_id")
    )


def _filter_unresolved_buckets(
    assignments: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the texts in buckets that may still contain undetected matches.

    ``parties`` lists each text's comparison groups. A group is keyed by a leader and merges the
    unresolved buckets whose hubs are assigned to that leader.
    """
    is_hub, compared_to_hub = (
        F.col(name) == F.col("hub") for name in ("text_id", "best_hub")
    )
    members = with_salted_aggregates(
        assignments.select(
            "text_id", "leader", "best_hub", F.explode("hubs").alias("hub")
        ),
        "hub",
        "text_id",
        F.col("is_divided") & F.col("has_unseen_pair"),
        party=F.max(F.when(is_hub, F.col("leader"))),
        is_divided=F.min("leader") != F.max("leader"),
        has_unseen_pair=(F.count("*") > 2) | ~F.bool_and(is_hub | compared_to_hub),
    )
    comparison_groups = members.groupBy("text_id").agg(
        F.first("leader").alias("leader"), F.collect_set("party").alias("parties")
    )
    return comparison_groups.join(candidates.select("text_id", "text"), "text_id")


def _prune_low_overlap_texts(texts: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Drop texts that share too few shingles with all others combined to reach the threshold."""

    def shingles(text: str) -> np.ndarray:
        return matcher.shingles(text).view(np.int64)

    shingle = F.explode(text_udf(shingles, "array<long>")("text")).alias("shingle")
    # An owner is computed for every shingle, but only used for shingles that occur in one text.
    by_shingle = texts.select("text_id.*", shingle).groupBy("shingle")
    owner = F.struct(F.min("first_id").alias("first_id"), F.min("tie").alias("tie"))
    unique_counts = (
        by_shingle.agg(owner.alias("text_id"), F.count("*").alias("owners"))
        .filter(F.col("owners") == 1)
        .groupBy("text_id")
        .agg(F.count("*").alias("private"))
    )
    shared_count = F.col("size") - F.coalesce("private", F.lit(0))
    can_match = matcher.is_reached(shared_count, F.col("size"), shared_count)
    return (
        texts.join(unique_counts, "text_id", "left").filter(can_match).drop("private")
    )


def _assign_tiles(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate each text to the tiles that need it, flagged as a row, a column or both.

    A comparison group's tiles go to consecutive partitions, because hash partitioning would put
    several of them in the same task.
    """
    target_blocks = math.isqrt(num_partitions)

    def count_blocks(include: Column) -> Column:
        load = F.greatest(F.col("size") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_TEXTS))
        min_blocks = F.least(
            F.ceil(F.count_if(include) / _SMALL_BLOCK_TEXTS), F.lit(target_blocks)
        )
        return F.greatest(
            F.ceil(F.sum(F.when(include, load.cast("decimal(18,6)")))), min_blocks
        )

    def tile_key(row: Column, column: Column) -> Column:
        return F.struct("party", row.alias("row"), column.alias("column"))

    has_other_leader = F.col("leader") != F.col("party")
    num_rows = F.col("tile_rows")
    num_columns = F.col("tile_columns")
    members = with_salted_aggregates(
        texts.withColumn("party", F.explode("parties")).drop("parties"),
        "party",
        "text_id",
        (num_rows > 0) & (F.col("texts") > 1),
        texts=F.count("*"),
        tile_rows=count_blocks(has_other_leader).cast("long"),
        tile_columns=count_blocks(F.lit(True)).cast("long"),
    )
    row = F.pmod("text_id.tie", num_rows)
    column = F.pmod("text_id.tie", num_columns)
    column_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1), lambda i: tile_key(i, column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1), lambda j: tile_key(row, j)
    )
    tiles = F.when(has_other_leader, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    tile_index = (
        F.hash("party") + F.col("tile.row") * num_columns + F.col("tile.column")
    )
    return members.withColumn("tile", F.explode(tiles)).select(
        F.pmod(tile_index, F.lit(num_partitions)).cast("int").alias("task"),
        "tile",
        "leader",
        "text",
        (has_other_leader & (F.col("tile.row") == row)).alias("is_row"),
        (F.col("tile.column") == column).alias("is_column"),
    )


def _find_tile_edges(texts: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Find enough edges between leaders to connect all matching texts in each comparison group."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        side_indices = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
        )
        root_indices = matcher.link_up(to_python_values(tile["text"]), *side_indices)
        return pa.table(
            {"leader": tile["leader"], "reached": tile["leader"].take(root_indices)}
        )

    node_type = texts.schema["leader"].dataType
    schema = StructType().add("leader", node_type).add("reached", node_type)
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    tiles = _assign_tiles(texts, num_partitions).repartitionById(num_partitions, "task")
    return tiles.groupBy("task", "tile").applyInArrow(build_spanning_forest, schema)
