"""Jobs that export or erase all of a data subject's personal data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators import privacy
from trailkeep.plans.common import copy_archive, read_person_table, copy_person_table
from trailkeep.sources.datasets import Replace
from trailkeep.sources.folders import create_scratch_folder
from trailkeep.sources.store import Store
from trailkeep.sources.tables import read_table, read_tables

_OTHER_TABLES = ("person_backups", "person_changes")


def person_data_export(
    spark: SparkSession,
    data_dir: str,
    people: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export all retained personal data as one JSON document per person; return a row per value.

    If given, ``people`` limits the export to its ``person_id`` values, and ``output`` is the
    destination folder, which must not already exist.
    """
    table = read_person_table(spark, data_dir)
    backups, changes = read_tables(spark, data_dir, *_OTHER_TABLES)
    other_sources = {
        "history_versions": table.history,
        "backup_sets": backups,
        "pending_changes": changes,
    }
    documents = privacy.build_personal_data_documents(
        table.current, other_sources, table.keys, table.data_columns, people
    )
    output_path = output or f"{create_scratch_folder(spark, 'personal-data')}/documents"
    documents.write.json(output_path)
    exported_documents = spark.read.json(output_path, documents.schema, mode="FAILFAST")
    return exported_documents.select(*table.keys, F.inline("values"))


def person_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every person deleted in the change feed and return the remaining rows.

    The erasure runs on copies of all affected tables.
    """
    person_table = copy_person_table(spark, data_dir)
    archive = copy_archive(spark, data_dir)
    related_store = Store(spark, create_scratch_folder(spark, "backups-and-changes"))
    related_store.commit(
        *(Replace(name, read_table(spark, data_dir, name)) for name in _OTHER_TABLES)
    )
    delete_events = read_table(spark, data_dir, "person_changes").filter(
        F.col("op") == "D"
    )
    privacy.erase(delete_events, person_table, [related_store], archive)

    pii_tables = {
        "persons": person_table.table.current,
        "person_history": person_table.table.history,
    }
    pii_tables |= {name: related_store.read(name) for name in _OTHER_TABLES}
    remaining_by_table = {
        name: df.select("person_id", "email") for name, df in pii_tables.items()
    }
    remaining_by_table["audit_archive"] = archive.rows().select(
        "event_time", "sequence_number", "statement"
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.select(F.lit(name).alias("source_table"), "*")
            for name, df in remaining_by_table.items()
        ),
    )
