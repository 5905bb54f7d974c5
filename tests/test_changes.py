from pyspark.sql import functions as F

from tests.builders import day, people, record, table, version
from tests.compare import collect_row_counts, collect_rows
from trailkeep import VersionedTable
from trailkeep.operators import joins
from trailkeep.operators.versioning import changes


def make_email_query(email: str) -> str:
    return f"... WHERE email = '{email}'"


def test_mass_update_detection_treats_null_as_regular_value(spark):
    old_names = {1: None, 2: None, 3: "same"}
    versioned_table = people(
        spark,
        [version(key, "same", day(2)) for key in old_names],
        [
            version(key, name, day(1), day(2), city=name or str(key))
            for key, name in old_names.items()
        ],
    )
    assert collect_row_counts(
        changes.detect_mass_updates(versioned_table, min_rows=2)
    ) == {
        (day(2), "first_name", "same", 2, 1, None): 1,
        (day(2), "city", None, 3, 3, None): 1,
    }


def test_mass_update_detection_avoids_cross_join_of_conflicting_versions(spark):
    """A cross join of the conflicting versions would require 10 billion comparisons."""
    base_df = table(
        spark,
        "persons",
        [version(1, "", day(1), day(2)), version(1, "", day(2), day(3))],
    )
    exploded_df = base_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    conflicting_df = exploded_df.withColumn(
        "first_name", F.col("n").cast("string")
    ).drop("n")
    other_table = people(
        spark, [version(2, "7", day(2))], [version(2, "x", day(1), day(2))]
    )
    versioned_table = VersionedTable(
        other_table.current, other_table.history.union(conflicting_df), other_table.keys
    )
    result_df = changes.detect_mass_updates(versioned_table, min_rows=2)
    assert collect_rows(result_df) == [(day(2), "first_name", "7", 2, 100_000, None)]


def test_attribution_prefers_email_match_over_later_time_only_match(spark):
    end_times = {1: day(2, 0, 0, 5), 2: day(2, 0, 0, 5), 3: day(2, 0, 0, 10)}
    closed_versions = [
        version(key, "a", day(1), end, email=f"{key}@x")
        for key, end in end_times.items()
    ]
    writes = [
        record(
            day(2),
            make_email_query("1@x"),
            action_id="UPD",
            server_principal_name="named",
        ),
        record(day(2, 0, 0, 4), action_id="DEL", server_principal_name=None),
        record(day(2, 0, 0, 4), action_id="DEL", server_principal_name="sweeping"),
    ]
    attributed_df = changes.attribute_changes(
        table(spark, "person_history", closed_versions),
        ["person_id"],
        table(spark, "audit_archive", writes),
    )
    assert sorted(
        collect_rows(
            attributed_df.select("person_id", "evidence", "server_principal_name")
        )
    ) == [
        (1, "email", "named"),
        (2, "time", "sweeping"),
        (3, "none", None),
    ]


def test_lookups_match_email_owners_as_of_event_time(spark):
    versioned_table = people(
        spark,
        [
            version(2, "heir", day(5), email="a@x"),
            version(3, "sharer", day(1), email="a@x"),
        ],
        [version(1, name, day(1), day(5), email="a@x") for name in ("first", "rival")],
    )
    reads_df = table(
        spark,
        "audit_archive",
        [record(day(n), make_email_query("a@x")) for n in (2, 2, 5, 7)],
    )
    assert sorted(
        collect_rows(changes.count_lookups_by_login(versioned_table, reads_df))
    ) == [
        (1, "ann", 2, day(2), day(2)),
        (2, "ann", 2, day(5), day(7)),
        (3, "ann", 4, day(2), day(7)),
    ]


def test_change_log_distributes_conflicting_version_pairs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "PAIRS_PER_LANE", 100)
    conflicting_versions = [
        version(1, f"{day_no}-{n}", day(day_no), day(day_no + 1))
        for day_no in (1, 2)
        for n in range(40)
    ]
    partition_counts = collect_row_counts(
        changes.build_change_log(people(spark, [], conflicting_versions)).select(
            F.spark_partition_id()
        )
    )
    assert (
        sum(partition_counts.values()) == 1600 and max(partition_counts.values()) < 800
    )
