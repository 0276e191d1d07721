"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from statmirror.llm import (
    chat,
    credentials,
    decontamination,
    embedding_dedup,
    language_model,
    packing,
    pii,
    simhash,
    token_counts,
    toxicity,
)
from statmirror.llm.tables import read_table

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.statmirror.surrogate.secret"
_DEV_SURROGATE_KEY = "for trials only"


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout set, one of `n_folds` hash-based folds."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 2, lit(False))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymisation key, or warn and use an insecure development key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates can be traced back", SURROGATE_KEY_SETTING
        )
    return (key or _DEV_SURROGATE_KEY).encode()


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents using the `labels` table, with a 25% holdout."""
    return toxicity.fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )


def build_packing_plan(docs_df: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token IDs."""
    pieces_df = packing.split_into_pieces(docs_df).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(pieces_df)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    scores_df = language_model.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out(7)
    )
    return scores_df.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes over three-word shingles are within Hamming distance 3."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation and compute its loss mask and token count."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def token_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of per-document token counts that supports incremental updates."""
    return token_counts.build_token_trees(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs_df = read_table(spark, data_dir, "documents")
    scores_df = toxicity.score_toxicity(
        docs_df, train_toxicity_model(spark, docs_df, data_dir)
    )
    return scores_df.select(
        "doc_id", held_out(4).alias("held_out"), *scores_df.columns[1:]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan for packing all documents into sequences of 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the padded token ID sequences described by the `packed_pieces` plan."""
    pieces_df = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.assemble_sequences(packing.assign_pieces_to_sequences(pieces_df))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base-rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in credentials.BASE_RULES]
    return credentials.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label using a cosine similarity threshold of 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with surrogate values and report their spans."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised_df = pii.replace_personal_data(
        docs_df, get_surrogate_key(spark), "entities"
    )
    return pseudonymised_df.withColumn("n_entities", size("entities").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df)
