"""Check invariants and error bounds for plans whose output has no exact SQL equivalent."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse
from xml.etree import ElementTree

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from trailkeep.plans.audit import log, reports
from trailkeep.plans.audit.sql import AUDIT_NEW_RECORDS
from trailkeep.plans.common_sql import IN_AUDIT_FILES, VERSIONS
from trailkeep.plans.encryption.people import EXAMPLE_KEY, person_encrypt
from trailkeep.plans.security.assessment import security_assess
from trailkeep.plans.security.sql import SECURITY_FINDINGS
from trailkeep.plans.streams.replays import audit_persist_stream
from trailkeep.plans.versioning import reads


def test_audit_file_scan_returns_expected_records_for_each_format(spark, data_dir):
    scanned_df = log.audit_file_scan(spark, data_dir)
    columns = ", ".join(
        f"hex({c})" if c.endswith("_sid") else c for c in scanned_df.columns[2:]
    )
    _, expected = run_sql(
        data_dir, f"SELECT {columns} FROM audit_log WHERE {IN_AUDIT_FILES}"
    )
    rows = collect_rows(scanned_df)
    for file_format in ("json", "csv", "parquet"):
        assert_same_rows([row[2:] for row in rows if row[0] == file_format], expected)
    source_paths = {Path(urlparse(row[1]).path) for row in rows}
    assert all(
        path.is_file() and path.parent.name == "ObjectAccessLog"
        for path in source_paths
    )


def test_extracted_details_match_reference_xml_parser(spark, data_dir):
    def parse_details(text: str) -> tuple:
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return False, None, None, None
        client, address, rows = (
            root.findtext(n) or None for n in ("client", "address", "rows")
        )
        return True, client, address, int(rows) if rows and rows.isdigit() else None

    _, records = run_sql(
        data_dir,
        """SELECT event_time, sequence_number, server_principal_name, additional_information
           FROM audit_archive WHERE additional_information <> ''""",
    )
    expected = [(*row[:3], *parse_details(row[3])) for row in records]
    assert_same_rows(
        collect_rows(reports.audit_details_extract(spark, data_dir)), expected
    )


def test_approx_distinct_logins_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """WITH uses AS (
               SELECT DISTINCT schema_name, event_time::DATE AS d, server_principal_name AS who
               FROM audit_archive WHERE succeeded AND who IS NOT NULL)
           SELECT schema_name, a.d, count(*) FILTER (b.d = a.d), count(DISTINCT who)
           FROM (SELECT DISTINCT schema_name, d FROM uses) a JOIN uses b USING (schema_name)
           WHERE b.d BETWEEN a.d - 6 AND a.d GROUP BY ALL""",
    )
    estimates = {
        r[:2]: r[2:]
        for r in collect_rows(reports.distinct_logins_approx(spark, data_dir))
    }
    assert estimates.keys() == {row[:2] for row in exact_rows}
    for row in exact_rows:
        for exact_count, estimate in zip(row[2:], estimates[row[:2]]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_review_sample_covers_all_strata_without_time_bias(spark, data_dir):
    _, population = run_sql(
        data_dir,
        """SELECT database_name, succeeded, event_time, server_principal_name, action_id,
                  schema_name, object_name, statement
           FROM (SELECT DISTINCT * FROM audit_archive WHERE sequence_number = 1)""",
    )
    times_by_stratum = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for row in population:
        times_by_stratum[row[:2]].append(row[2])
    sample = collect_rows(reports.audit_review_sample(spark, data_dir))
    for row in sample:
        samples_by_stratum[row[:2]].append(row)
    assert not Counter(row[:2] + row[4:] for row in sample) - Counter(population)
    early_count = expected_early_count = 0
    for stratum, event_times in times_by_stratum.items():
        size, median = len(event_times), sorted(event_times)[len(event_times) // 2]
        ranks_and_sizes = sorted(row[2:4] for row in samples_by_stratum[stratum])
        assert ranks_and_sizes == [(n + 1, size) for n in range(min(size, 10))]
        early_count += sum(row[4] < median for row in samples_by_stratum[stratum])
        expected_early_count += (
            len(ranks_and_sizes) * sum(ts < median for ts in event_times) / size
        )
    assert abs(early_count - expected_early_count) < 2 * math.sqrt(len(sample))


def test_lifetime_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, yearly_lifetimes = run_sql(
        data_dir,
        """SELECT year(sys_end), list_sort(list(epoch_us(sys_end - sys_start) // 1000000))
           FROM person_history WHERE sys_start <= sys_end GROUP BY ALL""",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(reads.version_lifetime_quantiles(spark, data_dir))
    }
    assert actual.keys() == dict(yearly_lifetimes).keys()
    for year, lifetimes in yearly_lifetimes:
        count, *quantiles = actual[year]
        assert count == len(lifetimes)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(lifetimes, value) + 1
            max_rank = bisect_right(lifetimes, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_name_counts_are_sorted_descending(spark, data_dir):
    for plan in (reads.name_counts, reads.name_counts_as_of):
        counts = [count for _, count in collect_rows(plan(spark, data_dir))]
        assert counts == sorted(counts, reverse=True)


def test_assessment_reports_all_findings_with_details(spark, data_dir):
    findings_df = security_assess(spark, data_dir)
    described_findings_df = findings_df.filter(F.length("detail") > 0).drop("detail")
    assert_matches_sql(described_findings_df, data_dir, SECURITY_FINDINGS)


def test_person_encryption_round_trips_with_unique_nonces(spark, data_dir):
    encrypted_df = person_encrypt(spark, data_dir)
    encrypted_cols = encrypted_df.columns[3:8]
    decrypted_cols = (
        F.aes_decrypt(F.unhex(c), F.lit(EXAMPLE_KEY.secret)).cast("string")
        for c in encrypted_cols
    )
    _, originals = run_sql(
        data_dir,
        f"""SELECT person_id, sys_start, is_current, first_name, last_name, email, city,
                   birth_date::VARCHAR FROM {VERSIONS}""",
    )
    expected = [
        (*r, sum(len(v.encode()) + 28 for v in r[3:] if v is not None))
        for r in originals
    ]
    assert_same_rows(
        collect_rows(
            encrypted_df.select(
                *encrypted_df.columns[:3], *decrypted_cols, "stored_bytes"
            )
        ),
        expected,
    )
    nonces = [
        value[:24]
        for row in collect_rows(encrypted_df.select(*encrypted_cols))
        for value in row
        if value
    ]
    assert len(set(nonces)) == len(nonces)


def test_streaming_load_inserts_one_candidate_record_per_new_key(spark, data_dir):
    _, candidates = run_sql(data_dir, AUDIT_NEW_RECORDS)
    inserted = collect_rows(audit_persist_stream(spark, data_dir))
    assert sorted(row[:2] for row in inserted) == sorted(
        {row[:2] for row in candidates}
    )
    assert set(inserted) <= set(candidates)
