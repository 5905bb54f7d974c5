"""A small synthetic dataset covering the edge cases that the schemas allow.

Values are drawn from small pools and timestamps from coarse grids, so ties, boundary values,
duplicates, nulls, cycles and near-identical names are common. The first value in a pool is a
hot key.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trailkeep.schemas import MAX_LENGTHS, REQUIRED_COLUMNS, TABLES
from trailkeep.sources.tables import table_path

ONE_MICROSECOND = timedelta(microseconds=1)

LOGINS = ["svc_portal", "ann", "Ann", "ann ", "bo", "", "zoë", "😀", "～", None]
DATABASES = ["people_hub", "shop", "Shop", "twin", "unlisted", None]
SCHEMAS = ["people", "app", "sys", "SyS", "sys ", "ſys", "", None]
OBJECTS = ["person", *(f"t{n}" for n in range(9)), None]
ACTIONS = ["SEL", "UPD", "DEL", "INS", "EXEC", "LGIN", "sel", None]
PRINCIPALS = [
    "dbo",
    "ann",
    "bo",
    "DBO",
    "cy",
    "staff",
    "leads",
    "admins",
    "public_reports",
]
TRACES = [
    "ObjectAccessLog_2",
    "ObjectAccessLog_10",
    "objectaccesslog",
    "Old_ObjectAccessLog",
]
SEGMENTS = [1, 2, 4, 5, 9, 10, 12]
EMAILS = ["a@x.example", "b@x.example", "A@x.example", "", None]
NAMES = ["Richard", "Ricky", "richard", "Richard ", "", "é", "é", "😀", "～", None]
STATEMENTS = [
    "SELECT * FROM person WHERE email = 'a@x.example'",
    "UPDATE person SET n = 1 WHERE email = 'b@x.example' OR email = 'a@x.example'",
    "DELETE person WHERE email = ''",
    "UPDATE person WHERE email = 'never closed",
    "  Select\tT1.c_2,  34,'it''s' ,\r\n'a\\' 5x6 É'''",
    'say "hi", \\N,\r',
    "7",
    " ",
    "",
    None,
]
DETAILS = [
    "<details><client>portal</client><address>192.0.2.1</address><rows>12</rows></details>",
    "<details><client> a &amp; b </client><rows>n/a</rows></details>",
    "<details><client/><address>192.",
    "",
    None,
]

# In the test session's time zone, 2017-03-12 has a DST gap and 2017-11-05 has a DST overlap.
AUDIT_DAYS = [
    "2017-11-01 09:55",
    "2017-03-12 02:10",
    *(
        f"2017-{day} 23:50"
        for day in ("09-30", "10-05", "10-28", "10-30", "11-01", "11-04")
    ),
]
LATER_DAYS = ["2017-11-11 23:55", "2017-11-05 01:10"]
OFFSETS = [300, 0, 1, 295, 298, 305, 595, 600, 900, 2400, 4200]
VERSION_TIMES = [
    "2017-11-01 10:00",
    "2009-06-01",
    "2010-01-01",
    "2017-01-01",
    "2017-03-12 02:15",
    "2017-07-16 02:00",
    "2017-10-01 00:00:00.000001",
    "2017-10-31",
    "2017-11-01 10:00:05",
    "2017-11-02",
    "2017-12-01",
    "2018-01-01 00:00:00.5",
]


class _RowGenerator(random.Random):
    def pick(self, pool: list):
        return pool[0] if self.random() < 0.3 else self.choice(pool)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def event_time(self, base_times: list[str]) -> datetime:
        offset = timedelta(seconds=self.pick(OFFSETS)) + ONE_MICROSECOND * self.choice(
            [0, 0, 0, 1, -1]
        )
        return datetime.fromisoformat(self.pick(base_times)) + offset

    def event(self, base_times: list[str]) -> dict:
        login = self.pick(LOGINS)
        name_parts = [self.pick(pool) for pool in (DATABASES, SCHEMAS, OBJECTS)]
        database, schema, name = (
            ("people_hub", "people", "person") if self.chance(0.25) else name_parts
        )
        return {
            "event_time": self.event_time(base_times),
            "sequence_number": 1 if self.chance(0.85) else self.choice([0, 2, 2, 3]),
            "action_id": self.pick(ACTIONS),
            "succeeded": self.chance(0.2 if login == "svc_portal" else 0.8),
            "is_column_permission": self.chance(0.2),
            "session_id": self.pick([51, 32767, -32768]),
            "server_principal_id": self.pick([1, 2**40]),
            "session_server_principal_name": (
                self.pick(LOGINS) if self.chance(0.02) else login
            ),
            "server_principal_name": login,
            "server_principal_sid": self.pick([b"\x01\xfe", b"", None]),
            "database_principal_name": self.pick([*PRINCIPALS[:5], None]),
            "server_instance_name": self.pick(["s1", "S1", None]),
            "database_name": database,
            "schema_name": schema,
            "object_name": name,
            "statement": self.pick(STATEMENTS),
            "additional_information": self.pick(DETAILS),
        }

    def damaged(self, event: dict) -> dict:
        """Copy the event, randomly injecting null, out-of-range or boundary-length values."""
        event = dict(event)
        if self.chance(0.06):
            event[self.choice(REQUIRED_COLUMNS)] = None
        if self.chance(0.03):
            event["session_id"] = self.choice([32768, -32769])
        if self.chance(0.12):
            column, max_length = self.choice(list(MAX_LENGTHS.items()))
            fill_char = b"\xff" if column.endswith("_sid") else self.choice("😀 ")
            event[column] = fill_char * (max_length + self.choice([0, 1]))
        return event

    def log(self, archive: list[dict]) -> list[dict]:
        new_events = [self.event(LATER_DAYS + AUDIT_DAYS[:3]) for _ in range(600)]
        return [
            {
                **self.damaged(event),
                "file_name": self.pick(TRACES),
                "audit_file_offset": offset,
                "segment": self.choice(
                    SEGMENTS if event["server_instance_name"] else SEGMENTS[:3]
                ),
                "action_group": self.pick(["OBJECT_ACCESS", "LOGIN", None]),
                "sequence_group_id": self.pick([b"\x00", None]),
            }
            for offset, event in enumerate(self.sample(archive, 150) + new_events)
        ]

    def export_line(self) -> str:
        fields = self.damaged(self.event(LATER_DAYS))
        for name, value in fields.items():
            if isinstance(value, bool):
                fields[name] = int(value)
            elif isinstance(value, bytes):
                fields[name] = value.hex()
            elif isinstance(value, datetime):
                fields[name] = f"{value:%Y-%m-%d %H:%M:%S.%f}{self.choice('07')}"
        invalid_fields = [
            ("event_time", "2017-02-30 10:00:00.0000000"),
            ("event_time", "2017-11-05 10:00:00.000000"),
            ("event_time", "2017-11-05 24:00:00.0000000"),
            ("succeeded", True),
            ("succeeded", 2),
            ("is_column_permission", "1"),
            ("sequence_number", 2**31),
            ("session_id", "51"),
            ("server_principal_id", 2**63),
            ("server_principal_id", 1.5),
            ("server_principal_sid", "ABC"),
            ("server_principal_sid", "zz"),
            ("Event_Time", {"unknown": [1]}),
        ]
        fields.update([self.choice(invalid_fields)] if self.chance(0.2) else [])
        if self.chance(0.5):
            fields = {
                name: value for name, value in fields.items() if value is not None
            }
        line = json.dumps(fields, ensure_ascii=self.chance(0.5)) + self.choice(
            ["", " "]
        )
        malformed_lines = [
            line[:-1],
            line + line,
            f"{line},{line}",
            f"{line}] x",
            f"[{line}]",
        ]
        return (
            self.choice(["", "null", "{}", *malformed_lines])
            if self.chance(0.12)
            else line
        )

    def person(self, person_id: int | None) -> dict:
        return {
            "person_id": person_id,
            "first_name": "Richard" if self.chance(0.3) else self.pick(NAMES),
            "last_name": None if self.chance(0.05) else "Oak",
            "email": EMAILS[0] if self.chance(0.5) else self.pick(EMAILS),
            "city": "" if self.chance(0.05) else None,
            "birth_date": None if self.chance(0.1) else date(1970, 1, 2),
        }

    def version_time(self) -> datetime:
        return datetime.fromisoformat(self.pick(VERSION_TIMES))

    def old_version(self) -> dict:
        start, end = sorted(
            (self.version_time(), self.version_time()), reverse=self.chance(0.1)
        )
        return {
            **self.person(self.pick(list(range(150)))),
            "sys_start": start,
            "sys_end": end,
        }

    def change(self, change_id: int) -> dict:
        base_times = LATER_DAYS + AUDIT_DAYS[:1]
        return {
            **self.person(self.pick([140, *range(100, 170), None, None])),
            "change_id": change_id,
            "op": self.pick(["U", "I", "D", "U", "D", "u", None]),
            "changed_at": None if self.chance(0.03) else self.event_time(base_times),
            "changed_by": self.pick(LOGINS),
            "channel": self.pick(["portal", None]),
            "tampered": self.pick([False, True, None]),
        }

    def backups(self) -> list[dict]:
        backup_times = {
            1: "2017-07-16 02:00",
            2: "2017-10-31",
            5: "2017-11-02",
            6: "2017-11-01 10:00",
        }
        return [
            {
                **self.person(person_id),
                "backup_set": backup_set,
                "taken_at": datetime.fromisoformat(taken_at)
                - ONE_MICROSECOND * self.randrange(2),
            }
            for backup_set, taken_at in backup_times.items()
            for person_id in self.sample(range(160), 130)
        ]

    def database(self, database_id: int, name: str) -> dict:
        owner_sids = [b"\x01", b"\x01", b"\x01\x00", b"", None]
        return {
            "database_id": database_id,
            "database_name": name,
            "server_instance_name": self.pick(["s1", "S1"]),
            "owner_sid": self.pick(owner_sids),
            "dbo_sid": self.pick(owner_sids),
        }

    def member(self) -> dict:
        return {
            "database_id": self.pick([0, 1, 2, 3, 4, 5, 6, 99]),
            "principal": self.pick(PRINCIPALS),
            "principal_type": self.pick(["USER", "ROLE"]),
            "role_name": self.choice([*PRINCIPALS[4:], "PUBLIC", None]),
        }

    def grant(self) -> dict:
        return {
            "database_id": self.pick([0, 1, 2, 3, 4, 99]),
            "schema_name": self.pick(["people", "app", "sys", None]),
            "object_name": self.pick(["person", "t1", None]),
            "column_name": self.pick([None, "c"]),
            "permission": self.pick(["SELECT", "UPDATE", "EXECUTE", "CONNECT"]),
            "grantee": self.choice(
                [*PRINCIPALS, "PUBLIC", "Public", "PUBLIC ", "publıc"]
            ),
            "is_deny": self.chance(0.12),
        }

    def key(self, key_id: int) -> dict:
        edge_case_protector = self.choice([None, 500, key_id, key_id + 2])
        return {
            "key_id": key_id,
            "server_instance_name": self.pick(["s1", "S1"]),
            "database_id": self.pick([None, *range(10), 99]),
            "kind": self.pick(
                ["data", "certificate", "symmetric", "asymmetric", "master", "Data"]
            ),
            "key_name": self.pick(["k", None]),
            "protected_by": key_id - 1 if self.chance(0.8) else edge_case_protector,
            "key_algorithm": self.pick(["AES", None]),
            "encryption_state": self.pick(
                ["encrypted", "unencrypted", "in_progress", None]
            ),
            "backed_up_at": self.pick([datetime(2017, 1, 1), None]),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    archive = [generator.event(AUDIT_DAYS) for _ in range(900)]
    specs = [
        {
            "database_name": name,
            "action_group": group,
            "enabled": generator.pick([True, False, None]),
        }
        for name in 2 * DATABASES[:-1]
        for group in ("OBJECT_ACCESS", "LOGIN")
    ]
    database_names = [
        "people_hub",
        "shop",
        "Shop",
        "twin",
        "twin",
        *(f"quiet{n}" for n in range(7)),
    ]
    return {
        "audit_archive": generator.with_repeats(archive),
        "audit_log": generator.with_repeats(generator.log(archive)),
        "audit_export": [
            {
                "file_name": "e",
                "line_no": n,
                "export_no": generator.choice([1, 2, 10]),
                "line": line,
            }
            for n, line in enumerate(generator.export_line() for _ in range(400))
        ],
        "audit_specs": specs,
        "persons": [
            {
                **generator.person(person_id),
                "sys_start": generator.version_time(),
                "sys_end": datetime.max,
            }
            for person_id in generator.sample(range(160), 120)
        ],
        "person_history": generator.with_repeats(
            [generator.old_version() for _ in range(500)]
        ),
        "person_changes": generator.with_repeats(
            [generator.change(n) for n in range(300)]
        ),
        "person_backups": generator.backups(),
        "db_inventory": [
            generator.database(*id_and_name)
            for id_and_name in enumerate(database_names)
        ],
        "db_members": generator.with_repeats([generator.member() for _ in range(70)]),
        "db_grants": generator.with_repeats([generator.grant() for _ in range(300)]),
        "db_keys": [generator.key(n) for n in range(80)],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)
