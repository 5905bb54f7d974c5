"""Process each distinct text once and join the results back to all of its duplicates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.expressions import (
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from trailkeep.session import get_shuffle_partitions
from trailkeep.sources.folders import checkpoint_to_parquet

# Replaces a null ``doc_id`` so that nulls sort last.
NULL_ID_SENTINEL = 2**63 - 1


def _doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def _lane(doc_id: Column, num_salts: int) -> Column:
    return F.pmod(F.hash(doc_id), F.lit(num_salts))


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _place(digest: Column, salt: Column) -> Column:
    return F.struct(digest.alias("digest"), salt.alias("lane"))


@dataclass(frozen=True, eq=False)
class DistinctTexts:
    """A checkpointed ``table`` with one row per distinct text in ``docs``, treating null as empty.

    Each row has a ``text_id``, the number of ``copies`` and the requested ``features``, but not the
    text. IDs sort by their ``first_id`` field, the smallest ``doc_id`` with that text. Documents are
    joined on the text digest plus a salt (``lane``), so large duplicate groups do not cause skew.
    """

    docs: DataFrame
    table: DataFrame
    lanes: int

    @classmethod
    def of(cls, docs: DataFrame, features: Column) -> "DistinctTexts":
        """Compute ``features``, which must depend only on the text, and store them once per text."""
        num_salts = get_shuffle_partitions(docs.sparkSession)
        text_id = F.struct(
            F.min("doc_id").alias("first_id"), F.xxhash64("digest").alias("tie")
        )
        distinct_df = (
            docs.select(_doc_id(), _digest(), features)
            .toDF("doc_id", "digest", "features")
            .groupBy("digest")
            .agg(
                text_id.alias("text_id"),
                F.count("*").alias("copies"),
                F.collect_set(_lane(F.col("doc_id"), num_salts)).alias("lanes"),
                F.first("features").alias("features"),
            )
        )
        return cls(docs, checkpoint_to_parquet(distinct_df), num_salts)

    def first_rows(self, df: DataFrame) -> DataFrame:
        """Return one document matching ``first_id`` for each ``text_id``, which must be unique."""
        row_col = unique_column_name(self.docs, "_row")
        return self._with_first_row(df, row_col).drop(row_col)

    def with_text(self, df: DataFrame) -> DataFrame:
        """Add the ``text`` column to a DataFrame that is unique on ``text_id``."""
        row_col = unique_column_name(self.docs, "_row")
        return self._with_first_row(df, row_col).select(
            f"{row_col}.*", text_or_empty().alias("text")
        )

    def annotate(
        self, results_df: DataFrame, build_fields: Callable[[Column], Column]
    ) -> DataFrame:
        """Join per-text results to the documents and add the fields built by ``build_fields``.

        ``results_df`` must have at most one row per ``text_id``. ``build_fields`` receives that row
        as a struct, or null if there is none, and returns a struct of the columns to add.
        """
        join_key = unique_column_name(self.docs, "_place")
        result_col = unique_column_name(self.docs, "_finding")
        salted_df = (
            results_df.select(
                "text_id", F.struct(*results_df.columns).alias(result_col)
            )
            .join(self.table.select("text_id", "digest", "lanes"), "text_id")
            .select("digest", F.explode("lanes").alias("lane"), result_col)
            .select(_place(F.col("digest"), F.col("lane")).alias(join_key), result_col)
        )
        joined_df = self.docs.withColumn(join_key, self._own_place()).join(
            salted_df, join_key, "left"
        )
        return with_struct_fields(joined_df, build_fields(F.col(result_col))).drop(
            join_key, result_col
        )

    def _with_first_row(self, df: DataFrame, row_col: str) -> DataFrame:
        """Return one document per row of ``df``, with that row in the struct column ``row_col``."""
        join_key = unique_column_name(self.docs, "_place")
        first_id = F.col(f"{row_col}.text_id.first_id")
        lookup_df = (
            df.select("text_id", F.struct(*df.columns).alias(row_col))
            .join(self.table.select("text_id", "digest"), "text_id")
            .select(
                _place(F.col("digest"), _lane(first_id, self.lanes)).alias(join_key),
                row_col,
            )
        )
        joined_df = self.docs.withColumn(join_key, self._own_place()).join(
            lookup_df, join_key
        )
        # An equality predicate would become a join key and prevent reuse of the documents' shuffle.
        return (
            joined_df.filter(_doc_id() <= first_id)
            .dropDuplicates([join_key])
            .drop(join_key)
        )

    def _own_place(self) -> Column:
        return _place(_digest(), _lane(_doc_id(), self.lanes))
