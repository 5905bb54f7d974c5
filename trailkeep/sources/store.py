"""Atomic commits across multiple Parquet datasets.

Spark's Parquet sink cannot update two folders atomically, and an append killed mid-commit leaves
partial output behind. Each write therefore goes to a new folder, and a numbered manifest, written
last, lists the active folders::

    <location>/data/<dataset>/write=<commit>-<id>/[<partition>=<value>/]part-*.parquet
    <location>/commits/<commit>.json

A commit writes the changed rows and compacts small folders in any affected partition that exceeds
the folder limit. Other partitions are untouched. A store supports one writer at a time; a commit
based on a stale manifest is rejected.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.errors import StoreError
from trailkeep.session import run_concurrently
from trailkeep.sources import folders
from trailkeep.sources.datasets import (
    BUCKET,
    Change,
    Clear,
    Dataset,
    Upsert,
    group_by_partition,
    select_folders_to_compact,
)
from trailkeep.sources.tables import empty_table

log = logging.getLogger(__name__)

_STAGE = "stage"

# Folder labels of this process's in-progress commits, which cleanup in any thread must skip.
_in_progress: set[str] = set()


class Store:
    """A snapshot of the datasets at a location, as of the latest commit seen by this instance."""

    def __init__(
        self, spark: SparkSession, location: str, codec: str = folders.DEFAULT_CODEC
    ):
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        self.codec = codec
        self.commit_no = 0
        self.properties: dict = {}
        self._data = f"{self.location}/data"
        self._datasets: dict[str, Dataset] = {}
        if manifests := self._manifests():
            manifest = json.loads(folders.read_text(spark, manifests[-1]))
            self.commit_no = manifest["commit_no"]
            self.properties = manifest["properties"]
            self._datasets = {
                name: Dataset(**d) for name, d in manifest["datasets"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._datasets

    @property
    def names(self) -> list[str]:
        """The names of the datasets."""
        return list(self._datasets)

    def schema(self, name: str) -> StructType:
        """Return a dataset's schema, including column metadata."""
        return self._dataset(name).struct

    def partitions(self, name: str) -> list[str]:
        """Return the sorted partition values of a partitioned dataset."""
        return sorted(group_by_partition(self._dataset(name).folders))

    def read(
        self,
        name: str,
        partitions: Collection | None = None,
        commit_column: str | None = None,
    ) -> DataFrame:
        """Read a dataset or selected partitions; ``commit_column`` adds each row's commit number."""
        dataset = self._dataset(name)
        df = self._newest(name, dataset, dataset.folders_of(partitions))
        if dataset.keys:
            df = df.filter(F.col("_deleted").isNull())
        commit_cols = [F.col("_commit").alias(commit_column)] if commit_column else []
        return df.select(*dataset.struct.names, *commit_cols)

    def read_near(self, df: DataFrame, *names: str) -> list[DataFrame]:
        """Read each bucketed dataset, pruned to the buckets that the keys in ``df`` hash to."""
        buckets = df.agg(
            *(F.collect_set(self._dataset(name).bucket()) for name in names)
        ).first()
        return list(map(self.read, names, buckets))

    def commit(
        self, *changes: Change, properties: Mapping | None = None, afresh: bool = False
    ) -> None:
        """Write the changes concurrently, then publish them atomically.

        If ``afresh`` is True, all existing datasets and properties are discarded. A no-op commit
        does not write a manifest or increment the commit number.
        """
        datasets, base_properties = (
            ({}, {}) if afresh else (dict(self._datasets), self.properties)
        )
        for change in changes:
            datasets[change.name] = Dataset.before_writing(
                change, datasets.get(change.name)
            )
        writes = [change for change in changes if not isinstance(change, Clear)]
        label = folders.unique_name(f"write={self.commit_no + 1:09d}")
        _in_progress.add(label)
        try:
            self._write_all(label, writes, datasets)
            self._publish(datasets, {**base_properties, **(properties or {})})
        finally:
            _in_progress.remove(label)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the staging area, outside any commit, and read it back."""
        parent = f"{self._data}/{_STAGE}"
        (folder,) = folders.write_to_new_folder(df, parent, "rows", codec=self.codec)
        return self.spark.read.schema(df.schema).parquet(f"{parent}/{folder}")

    def drop_stage(self) -> None:
        """Delete the data staged by this run."""
        for path in folders.list_created_paths(f"{self._data}/{_STAGE}/"):
            folders.remove_own(self.spark, path)

    def tidy(self) -> None:
        """Delete files written by this run that the latest commit does not reference.

        Does not list data folders. May invalidate DataFrames read before the latest commit.
        """
        unreferenced_paths = self._unused(folders.list_created_paths(f"{self._data}/"))
        for path in [*self._require_latest()[:-1], *unreferenced_paths]:
            folders.remove_own(self.spark, path)

    def sweep(self) -> list[str]:
        """Run ``tidy``, then return the orphaned folders left by previous runs.

        Orphaned folders are never read again, but deleting them is left to the storage owner.
        """
        self.tidy()
        listings = (
            folders.list_paths(self.spark, self._data, glob)
            for glob in ("*/*", "*/*/*=*")
        )
        if orphans := self._unused([path for paths in listings for path in paths]):
            log.warning(
                "%s holds %d unused folders of earlier runs",
                self.location,
                len(orphans),
            )
        return orphans

    def _dataset(self, name: str) -> Dataset:
        if name not in self._datasets:
            raise StoreError(f"{self.location} holds no {name!r} dataset")
        return self._datasets[name]

    def _manifests(self) -> list[str]:
        return folders.list_paths(self.spark, f"{self.location}/commits", "*.json")

    def _manifest_path(self, commit_no: int) -> str:
        return f"{self.location}/commits/{commit_no:09d}.json"

    def _require_latest(self) -> list[str]:
        manifests = self._manifests()
        if manifests and manifests[-1] != self._manifest_path(self.commit_no):
            raise StoreError(f"another writer has changed {self.location}")
        return manifests

    def _scan(self, name: str, dataset: Dataset, paths: Sequence[str]) -> DataFrame:
        """Read all stored rows. ``_commit`` comes from the path unless compaction persisted it."""
        schema = dataset.struct.add("_deleted", "boolean").add("_commit", "integer")
        if not paths:
            return empty_table(self.spark, schema)
        base_path = f"{self._data}/{name}"
        reader = self.spark.read.schema(schema.add("write", "string")).option(
            "basePath", base_path
        )
        commit_col = F.coalesce(
            "_commit", F.substring_index("write", "-", 1).cast("int")
        )
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in paths))
        return df.withColumn("_commit", commit_col).drop("write", BUCKET)

    def _newest(self, name: str, dataset: Dataset, paths: Sequence[str]) -> DataFrame:
        """Return the latest version of each row within the given folders, including tombstones."""
        df = self._scan(name, dataset, paths)
        upserts = [
            folder
            for group in group_by_partition(paths).values()
            for folder in group[1:]
        ]
        if not (dataset.keys and upserts):
            return df
        latest_commits = self._scan(name, dataset, upserts).groupBy(*dataset.keys)
        latest_commits = latest_commits.agg(F.max("_commit").alias("_newest"))
        key_conditions = [
            df[key].eqNullSafe(latest_commits[key]) for key in dataset.keys
        ]
        return df.join(
            latest_commits,
            [*key_conditions, F.col("_commit") < F.col("_newest")],
            "left_anti",
        )

    def _write_all(
        self, label: str, writes: list[Change], datasets: dict[str, Dataset]
    ) -> None:
        """Write the changes and add their folders to ``datasets``; delete all output on failure."""

        def write_change(change: Change) -> list[str]:
            dataset = datasets[change.name]
            return self._write(
                label, change.name, dataset, _prepare_rows_for_write(change, dataset)
            )

        try:
            for change, new_folders in zip(
                writes, run_concurrently(self.spark, write_change, writes)
            ):
                updated = datasets[change.name].exchanged([], new_folders)
                datasets[change.name] = self._merged(
                    label, change.name, updated, group_by_partition(new_folders)
                )
        except Exception:
            for change in writes:
                for path in folders.list_created_paths(
                    f"{self._data}/{change.name}/{label}-"
                ):
                    folders.remove_own(self.spark, path)
            raise

    def _write(
        self, label: str, name: str, dataset: Dataset, df: DataFrame
    ) -> list[str]:
        if dataset.bucket_by:
            df = df.withColumn(BUCKET, dataset.bucket()).hint("rebalance", BUCKET)
        parent = f"{self._data}/{name}"
        return folders.write_to_new_folder(
            df, parent, label, dataset.partition_by, self.codec
        )

    def _merged(
        self, label: str, name: str, dataset: Dataset, partitions: Collection
    ) -> Dataset:
        """Compact small folders in the given partitions in one job; return the updated entry."""

        def get_folder_size(folder: str) -> int:
            return folders.get_size_bytes(self.spark, f"{self._data}/{name}/{folder}")

        full_compaction, partial_compaction = [], []
        for group in group_by_partition(dataset.folders_of(partitions)).values():
            selected = select_folders_to_compact(group, get_folder_size)
            (
                full_compaction if len(selected) == len(group) else partial_compaction
            ).extend(selected)
        if not full_compaction + partial_compaction:
            return dataset
        # A tombstone is only needed while an older folder may still contain the deleted row.
        df = self._newest(name, dataset, full_compaction).filter(
            F.col("_deleted").isNull()
        )
        df = df.unionByName(self._newest(name, dataset, partial_compaction))
        if not dataset.bucket_by:
            df = df.hint("rebalance", *filter(None, [dataset.partition_by]))
        if dataset.sort_by:
            df = df.sortWithinPartitions(*dataset.sort_by)
        return dataset.exchanged(
            full_compaction + partial_compaction, self._write(label, name, dataset, df)
        )

    def _publish(self, datasets: dict[str, Dataset], properties: dict) -> None:
        self._require_latest()
        if self.commit_no and (datasets, properties) == (
            self._datasets,
            self.properties,
        ):
            return
        commit_no = self.commit_no + 1
        manifest = {
            "commit_no": commit_no,
            "properties": properties,
            "datasets": {name: asdict(dataset) for name, dataset in datasets.items()},
        }
        try:
            folders.create_text(
                self.spark, self._manifest_path(commit_no), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise StoreError(f"another writer has changed {self.location}") from error
        self.commit_no, self.properties, self._datasets = (
            commit_no,
            properties,
            datasets,
        )

    def _unused(self, paths: Sequence[str]) -> list[str]:
        """Return the outermost paths that neither the latest nor an in-progress commit uses."""
        used = {
            f"{self._data}/{name}/{f}"
            for name, d in self._datasets.items()
            for f in d.folders
        }
        used |= {path.rpartition("/")[0] for path in used}
        pending_labels = tuple(_in_progress)
        unused = {
            path
            for path in set(paths) - used
            if not any(label in path for label in pending_labels)
        }
        return sorted(path for path in unused if path.rpartition("/")[0] not in unused)


def _prepare_rows_for_write(change: Change, dataset: Dataset) -> DataFrame:
    """Validate and select the dataset's columns; tombstones keep only key and partition values."""
    schema = dataset.struct
    input_types = dict(change.rows.dtypes)
    if invalid_cols := [
        f.name for f in schema if input_types.get(f.name) != f.dataType.simpleString()
    ]:
        raise StoreError(
            f"columns {invalid_cols} of {change.name!r} are missing or of another type"
        )
    if not isinstance(change, Upsert) or change.delete_where is None:
        return change.rows.select(*schema.names)
    not_deleted = F.col("_deleted").isNull()
    key_cols = {*change.keys, dataset.partition_by}
    columns = (
        c if c in key_cols else F.when(not_deleted, F.col(c)).alias(c)
        for c in schema.names
    )
    flagged_df = change.rows.withColumn("_deleted", F.when(change.delete_where, True))
    return flagged_df.select(*columns, "_deleted")
