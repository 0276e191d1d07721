"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, near duplicates and benchmark-contaminated documents, in that order,
then replaces PII and packs the result. Each stage consumes the full output of the previous stage,
which is checkpointed to Parquet first. See each operator for its edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from statmirror.llm import decontamination, jobs, pii, simhash, toxicity
from statmirror.llm.tables import read_table, checkpoint_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in `sf_dir` and drop the documents it flags.

    Null text is scored as empty, and duplicate rows get the same result. If there are no labels,
    all documents are kept.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest doc_id in each near-duplicate group.

    Null and empty texts form one group, duplicate rows collapse to one, and rows with a null ID
    are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`.

    No rows are dropped. Null text stays null and has a null length.
    """
    pseudonymised_df = pii.replace_personal_data(docs, jobs.get_surrogate_key(spark))
    return pseudonymised_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence.

    Null or empty text yields only an end token. Duplicate rows are packed separately.
    """
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces empty output."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = checkpoint_step(stage(spark, df, sf_dir))
    return df
