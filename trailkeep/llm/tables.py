"""Input table schemas, table loading and tokenizer path resolution for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from trailkeep.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against ``$TOKENIZER_DIR``; return an absolute path unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
