"""Helpers for reading corpus tables and checkpointing intermediate results between steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from statmirror.sources.sieve import anti_join
from statmirror.sources.tables import table_path
from statmirror.sources.workspace import materialize, shuffles_released

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a bigint, `text` with nulls as empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize a step's output in the shared directory and release its upstream shuffles.

    Later steps read the saved table, so losing an executor never recomputes earlier steps.
    """
    with shuffles_released(df.sparkSession):
        return materialize(df)


def drop_documents(docs: DataFrame, key: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Drop documents whose `key` is in `keys_to_drop`, a materialized single-column table.

    All columns are preserved. Documents are filtered at the scan, so the anti join does not shuffle
    their text.
    """
    keyed = docs.select(key.alias(*keys_to_drop.columns), struct("*").alias("doc"))
    return anti_join(keyed, keys_to_drop).select("doc.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
