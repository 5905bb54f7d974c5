"""Archive maintenance: small-file compaction and moving old dates to cold storage."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trailkeep.errors import StoreError
from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.copies import except_all_skewed


def compact(archive: Archive, dates: Collection | None = None) -> list[str]:
    """Compact the small files from frequent loads into large files sorted by the load key.

    Returns the paths that ``Store.sweep`` could not remove.
    """
    target_dates = archive.dates() if dates is None else dates
    return archive.rewrite(target_dates, archive.rows(target_dates), clustered=True)


def copy_to_cold(hot: Archive, cold: Archive, cutoff_date: date) -> list[str]:
    """Copy hot rows dated before ``cutoff_date`` to the cold archive, unless already there.

    The copy is read back and verified against its source by row count and checksum.
    Returns all of the hot archive's dates before the cutoff.
    """
    old_dates = [day for day in hot.dates() if day < cutoff_date.isoformat()]
    if old_dates:
        missing_df = _find_hot_only_rows(hot, cold, old_dates)
        load_no = cold.load_no
        cold.append(missing_df)
        copied_df = cold.rows_since(load_no)
        if _compute_checksum(copied_df, hot.columns) != _compute_checksum(
            missing_df, hot.columns
        ):
            raise StoreError(
                f"the copy in {cold.store.location} differs from its source"
            )
    return old_dates


def move_to_cold(hot: Archive, cold: Archive, cutoff_date: date) -> list[str]:
    """Move whole date partitions to the cold archive; an interrupted move is safe to rerun.

    The cold archive is registered as a tier of the hot one, so later loads also check its keys.
    Returns the paths that ``Store.sweep`` could not remove from the hot archive.
    """
    if hot.store.location == cold.store.location:
        raise ValueError("the cold archive must be another than the hot one")
    hot.add_tier(cold)
    return hot.drop(copy_to_cold(hot, cold, cutoff_date))


def union_tiers(hot: Archive, cold: Archive) -> DataFrame:
    """Union both tiers and add a ``tier`` column, without double-counting rows during a move."""
    hot_df = _find_hot_only_rows(hot, cold, hot.dates()).withColumn(
        "tier", F.lit("hot")
    )
    return hot_df.unionByName(cold.rows().withColumn("tier", F.lit("cold")))


def _find_hot_only_rows(
    hot: Archive, cold: Archive, dates: Collection[str]
) -> DataFrame:
    """Return the hot rows for ``dates`` not yet copied, comparing only dates in both tiers."""
    common_dates = set(dates) & set(cold.dates())
    uncopied_df = except_all_skewed(hot.rows(common_dates), cold.rows(common_dates))
    return hot.rows(set(dates) - common_dates).unionByName(uncopied_df)


def _compute_checksum(df: DataFrame, columns: list[str]) -> Row:
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    ).first()
