"""Synthetic test documents and edge-case rows that every operator must handle."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion".split(),
    "de": "sch ung ver ein ch be ge keit ü ä ß tz".split(),
    "fr": "eau oi é è que ment aux ier ç ê elle ou".split(),
    "ru": "ст но ра ов ен ть ый щи ко пр я жд".split(),
}

# Nulls, blanks, a duplicate row, two texts sharing an ID, and rows with a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t \n"),
    (9004, "x"),
    (9005, "Twice the same row. 😀 É"),
    (9005, "Twice the same row. 😀 É"),
    (9006, "One text of this id."),
    (9006, "Quite another under it!"),
    (None, "A text without an id."),
    (None, None),
    (-7, "1234 5678"),
]

# Caller-supplied column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "text_id",
        "digest",
        "features",
        "copies",
        "lanes",
        "lane",
        "hash",
        "rank",
        "size",
        "lost",
    ),
    *(
        "_place",
        "_FINDING",
        "_row",
        "_result",
        "_lane",
        "_key",
        "_group",
        "_address",
        "_decision",
    ),
    *("token", "address", "name", "a.b c"),
)


def words(num_words: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate ``num_words`` random words, grouped into sentences of eight."""
    tokens = words(num_words, seed, lang)
    return " ".join(
        f"{' '.join(tokens[start : start + 8])}." for start in range(0, num_words, 8)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[pos : pos + num_deleted] = [f"new{seed}x{i}"] * num_inserted
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id``, ``text`` and any extra string columns."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ["text", *extra_columns.split()]),
    ]
    names = [name for name, _ in fields]
    table = pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *result_columns)),
    )


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that caller-supplied columns are intact."""
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert not any(
        name.startswith("_") and name not in CONFLICTING_COLUMNS
        for name in table.column_names
    )
    if set(CONFLICTING_COLUMNS) & set(table.column_names):
        assert all(
            set(table[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS
        )
    return sort_rows(zip(*(table[name].to_pylist() for name in columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def sample_rows(data_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))
