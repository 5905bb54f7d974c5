"""Utilities for managing folders on the cluster's shared file system.

All deletes go through :func:`remove_own`, which only deletes paths created by this process.
Paths supplied by a caller or written by a previous run are never deleted.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CODEC = "zstd"

_created_paths: set[str] = set()

# Lineage: maps each table materialized by this run, and not yet deleted, to its source tables.
_checkpoint_sources: dict[str, set[str]] = {}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def unique_name(label: str) -> str:
    """Generate a file name that is unique across runs and attempts."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def list_paths(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths matching a glob in a folder; empty if the folder is missing."""
    file_system, glob_path = _resolve(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the base names of the paths found by ``list_paths``."""
    return [path.rpartition("/")[2] for path in list_paths(spark, folder, pattern)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"cannot rename {source} to {target}")
    if source in _created_paths:
        _created_paths.remove(source)
        _created_paths.add(target)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
    temp_path = unique_name(f"{path}.draft")
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    _created_paths.add(temp_path)
    try:
        stream.write(text.encode())
        stream.close()
        rename(spark, temp_path, path)
    finally:
        remove_own(spark, temp_path)


@contextmanager
def drafted(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging folder path, and atomically rename it to ``name`` on success."""
    staging_path = f"{parent}/{unique_name('_draft')}"
    _created_paths.add(staging_path)
    try:
        yield staging_path
        rename(spark, staging_path, f"{parent}/{name}")
        _created_paths.remove(f"{parent}/{name}")
    finally:
        remove_own(spark, staging_path)


def write_to_new_folder(
    rows: DataFrame,
    parent: str,
    label: str,
    partition_by: str | None = None,
    codec: str = DEFAULT_CODEC,
) -> list[str]:
    """Write Parquet to a new folder and return the data folders, relative to ``parent``."""
    name = unique_name(label)
    path = f"{parent}/{name}"
    _created_paths.add(path)
    rows.write.parquet(path, partitionBy=partition_by, compression=codec)
    if partition_by is None:
        return [name]
    leaf_dirs = [
        f"{name}/{d}" for d in list_names(rows.sparkSession, path, f"{partition_by}=*")
    ]
    _created_paths.update(f"{parent}/{d}" for d in leaf_dirs)
    return leaf_dirs


def list_created_paths(prefix: str) -> list[str]:
    """List the paths starting with ``prefix`` that this run has created and not yet deleted."""
    return sorted(path for path in list(_created_paths) if path.startswith(prefix))


def remove_own(spark: SparkSession, path: str) -> bool:
    """Delete the path only if this run created it, and return True on success."""
    if path not in _created_paths:
        return False
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)
    _created_paths.difference_update([path, *list_created_paths(f"{path}/")])
    _checkpoint_sources.pop(path, None)
    return not file_system.exists(hadoop_path)


def remove_derived_checkpoints(spark: SparkSession, location: str) -> list[str]:
    """Delete the checkpoints that this run has derived from data under a location.

    This invalidates any DataFrames that read them. Returns the paths of the remaining tables this
    run derived from that location, such as saved reports, which are left for their owner to handle.
    """
    derived_paths = (
        path
        for path, sources in list(_checkpoint_sources.items())
        if any(source.startswith(f"{location}/") for source in sources)
    )
    return [
        path
        for path in derived_paths
        if not remove_own(spark, path) and list_names(spark, path)
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            f"{qualify_path(spark, configured_dir).rstrip('/')}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trailkeep-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new, empty folder inside the shared folder."""
    path = f"{get_shared_folder(spark)}/{unique_name(label)}"
    make_folder(spark, path)
    return path


def written(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as plain Parquet and read it back. The path must not already exist."""
    spark = rows.sparkSession
    sources = _get_input_table_paths(rows)
    _checkpoint_sources[qualify_path(spark, path)] = set().union(
        *(_checkpoint_sources.get(s, {s}) for s in sources)
    )
    rows.write.parquet(path, partitionBy=partition_by, compression=DEFAULT_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and truncate its lineage; the result survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet provides accurate size statistics for downstream joins.
    """
    return written(rows, _new_temp_path(rows.sparkSession, "checkpoint"))


@contextmanager
def computed_once(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame in the shared folder for reuse, and delete the files on exit."""
    path = _new_temp_path(rows.sparkSession, "interim")
    try:
        yield written(rows, path, partition_by)
    finally:
        remove_own(rows.sparkSession, path)


@contextmanager
def interim_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames via ``computed_once``; clean up on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(computed_once(rows))


def _new_temp_path(spark: SparkSession, label: str) -> str:
    path = f"{get_shared_folder(spark)}/{unique_name(label)}"
    _created_paths.add(path)
    return path


def _get_input_table_paths(rows: DataFrame) -> set[str]:
    """Return a DataFrame's input folders in ``qualify_path`` format, without partition suffixes."""
    files = (unquote(uri).replace(":///", ":/", 1) for uri in rows.inputFiles())
    return {re.sub(r"(/[^/=]+=[^/]*)+$", "", file.rpartition("/")[0]) for file in files}
