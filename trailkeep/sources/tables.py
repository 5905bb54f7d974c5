"""Input table readers that always apply the declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailkeep.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed, empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)
