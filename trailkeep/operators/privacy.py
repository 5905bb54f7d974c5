"""Data subject requests: export a subject's personal data or erase it from all stores."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.ciphers import validate_key
from trailkeep.operators.audit.archive import QUARANTINE, Archive
from trailkeep.operators.joins import salted_lookup_join
from trailkeep.operators.skew import find_hot_key_hashes
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.sources.datasets import build_overwrite_changes
from trailkeep.sources.folders import computed_once, remove_derived_checkpoints
from trailkeep.sources.store import Store

ERASED = "[erased]"

# Target number of values per task in an export.
VALUES_PER_TASK = 1_000_000


def build_personal_data_documents(
    current: DataFrame,
    other_sources: Mapping[str, DataFrame],
    keys: Sequence[str],
    columns: Sequence[str],
    subjects: DataFrame | None = None,
) -> DataFrame:
    """Return one row per subject with their distinct non-null ``values`` in ``columns``, as strings.

    Each entry has a ``column_name``, an ``is_current`` flag and, for each of ``other_sources``, the
    number of the subject's distinct rows containing the value. ``subjects`` limits the export to
    its keys; if omitted, every subject with at least one value gets a document.

    Rows are repartitioned by subject before being unpivoted, with the partition count scaled to the
    number of values. Only subjects large enough to fill a task are salted across partitions.
    """
    value_structs = (
        F.struct(F.lit(name).alias("column_name"), F.col("_texts")[name].alias("value"))
        for name in columns
    )
    sources = {"is_current": current, **other_sources}
    subject_keys = reduce(
        DataFrame.union, (df.select(*keys) for df in sources.values())
    ).dropna()
    required_partitions = math.ceil(
        subject_keys.count() * len(columns) / VALUES_PER_TASK
    )
    num_partitions = max(
        required_partitions, current.sparkSession.sparkContext.defaultParallelism
    )
    partition_by = list(keys)
    if hot_key_hashes := find_hot_key_hashes(subject_keys, keys):
        partition_by.append(
            F.when(F.xxhash64(*keys).isin(hot_key_hashes), F.col("_lane"))
        )

    def prepare_source(source: str, df: DataFrame) -> DataFrame:
        df = df.dropna(subset=keys)
        if subjects is not None:
            df = salted_lookup_join(
                df, subjects.select(*keys).distinct(), keys, "left_semi"
            )
        string_values = F.struct(
            *(F.col(name).cast("string").alias(name) for name in columns)
        )
        salt = F.hash(*df.columns) if hot_key_hashes else F.lit(0)
        tagged = df.distinct().select(*keys, F.lit(source), string_values, salt)
        return tagged.toDF(*keys, "source", "_texts", "_lane")

    combined = reduce(DataFrame.union, map(prepare_source, sources, sources.values()))
    values = combined.repartition(num_partitions, *partition_by).select(
        *keys, "source", F.inline(F.array(*value_structs))
    )
    is_current = (F.col("is_current") > 0).alias("is_current")
    entry = F.struct("column_name", "value", is_current, *other_sources)
    return (
        values.dropna(subset="value")
        .groupBy(*keys, "column_name", "value")
        .agg(
            *(F.count_if(F.col("source") == source).alias(source) for source in sources)
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("values"))
    )


def erase(
    requests: DataFrame,
    table: StoredTable,
    other_stores: Sequence[Store] = (),
    archive: Archive | None = None,
    address_column: str = "email",
) -> list[str]:
    """Delete the requested subjects' rows and redact their addresses from archived statements.

    Rows are deleted from every dataset with the table's key columns: its current rows, history and
    quarantines, and any datasets in ``other_stores``, such as backups. No version is recorded. In
    the archive, its cold tiers and their quarantines, text between two single quotes that equals a
    subject's address is replaced with ``[erased]``. Encrypted data is rejected.

    The archive is redacted first, while the addresses can still be looked up, so an interrupted
    erasure can be retried. Returns directories that still hold old data but this run may not delete.
    """
    stores, tiers = [*other_stores, table.store], archive.tiers() if archive else []
    for store in (*stores, *(tier.store for tier in tiers)):
        for name in store.names:
            validate_key(store.schema(name), None)
    subjects = requests.select(*table.keys).dropna().distinct()
    with table.detached(), computed_once(subjects) as subjects:
        if tiers:
            with computed_once(
                _get_subject_addresses(stores, subjects, address_column)
            ) as addresses:
                for tier in tiers:
                    _redact_archive(tier, addresses)
        for store in stores:
            _delete_rows(store, subjects)
    stores += [tier.store for tier in tiers]
    return [
        path
        for s in stores
        for path in s.sweep() + remove_derived_checkpoints(s.spark, s.location)
    ]


def _find_datasets_with_columns(store: Store, columns: Sequence[str]) -> list[str]:
    return [
        name for name in store.names if set(columns) <= set(store.schema(name).names)
    ]


def _get_subject_addresses(
    stores: Sequence[Store], subjects: DataFrame, column: str
) -> DataFrame:
    columns = [*subjects.columns, column]
    address_dfs = (
        s.read(name).select(*columns)
        for s in stores
        for name in _find_datasets_with_columns(s, columns)
    )
    matched = salted_lookup_join(
        reduce(DataFrame.union, address_dfs), subjects, subjects.columns, "left_semi"
    )
    return (
        matched.filter(F.col(column) != "")
        .select(F.col(column).alias("quoted"))
        .distinct()
    )


def _delete_rows(store: Store, subjects: DataFrame) -> None:
    changes = []
    for name in _find_datasets_with_columns(store, subjects.columns):
        remaining = salted_lookup_join(
            store.read(name), subjects, subjects.columns, "left_anti"
        )
        changes += build_overwrite_changes(name, remaining)
    store.commit(*changes)


def _redact_archive(archive: Archive, addresses: DataFrame) -> None:
    """Redact quoted addresses by rewriting the affected date partitions and the quarantine."""
    with computed_once(
        _find_address_mentions(archive.rows(), addresses, "event_date")
    ) as mentions:
        dates = mentions.agg(F.collect_set("event_date")).first()[0]
        archive.rewrite(dates, _redact_statements(archive.rows(dates), mentions))
    if QUARANTINE in archive.store:
        quarantined = archive.store.read(QUARANTINE)
        redacted = _redact_statements(
            quarantined, _find_address_mentions(quarantined, addresses)
        )
        archive.store.commit(*build_overwrite_changes(QUARANTINE, redacted))


def _find_address_mentions(
    records: DataFrame, addresses: DataFrame, *kept: str
) -> DataFrame:
    """Find each ``quoted`` address, keyed by statement hash to avoid shuffling the statement text."""
    quoted_strings = F.regexp_extract_all("statement", F.lit("'([^']+)(?=')"))
    candidates = records.select(
        *kept, _statement_hash(), F.explode(quoted_strings).alias("quoted")
    )
    return salted_lookup_join(candidates, addresses, ["quoted"], "left_semi").distinct()


def _redact_statements(records: DataFrame, mentions: DataFrame) -> DataFrame:
    def redact_part(part: Column, index: Column) -> Column:
        is_quoted = index.between(1, F.size("parts") - 2)
        return F.when(
            is_quoted & F.array_contains("addresses", part), ERASED
        ).otherwise(part)

    addresses_by_hash = mentions.groupBy("statement_hash").agg(
        F.collect_set("quoted").alias("addresses")
    )
    return (
        salted_lookup_join(
            records.select("*", _statement_hash()),
            addresses_by_hash,
            ["statement_hash"],
        )
        .withColumn("parts", F.split("statement", "'"))
        .withColumn("statement", F.array_join(F.transform("parts", redact_part), "'"))
        .select(*records.columns)
    )


def _statement_hash() -> Column:
    return F.xxhash64("statement").alias("statement_hash")
