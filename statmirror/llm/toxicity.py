"""Toxicity classification with class-conditional Kneser-Ney language models.

One interpolated Kneser-Ney bigram model is fitted to toxic texts and one to non-toxic texts. A
text's margin is the difference between its two log-likelihoods, normalised by its length. Logistic
regression calibrates the margin into a probability.

Independently fitted models would differ by chance on every rare n-gram, and that noise would
outweigh the few informative ones. The models therefore back off to pooled counts: unless its counts
differ significantly by class, an n-gram's pooled count is split in its backoff's class proportions.

Both orders use continuation counts: an n-gram counts once per distinct preceding token, and that
count is split between the classes in proportion to its occurrences. Duplicated passages therefore
add no evidence. Tokens are word stems and suffixes, so the models generalise to unseen word forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    octet_length,
    struct,
    xxhash64,
)

from statmirror.functions.rowwise import with_pushdown_barrier
from statmirror.llm.batches import (
    TokenizedTexts,
    strip_punctuation,
    chain_hashes,
    hash_strings,
    lengths_to_offsets,
    run_sums,
    iter_text_blocks,
)
from statmirror.llm.tables import select_id_and_text, checkpoint_step, text_or_empty

THRESHOLD = 0.3
DISCOUNT = 0.75
STEM_LETTERS = 5
# Minimum G-test statistic for an n-gram to keep its own per-class counts (p < 1e-5).
G_TEST_THRESHOLD = 19.51
# Pseudo-count added to every text length, so one unusual word cannot dominate a very short text.
PRIOR_TOKENS = 100

_BLOCK_BYTES = 4 << 20
_WORD = re.compile(r"[^\W_]+")
_CLASSES = ("ordinary", "toxic")
_OCCURRENCE_SCHEMA = (
    "context int, before bigint, token bigint, ordinary bigint, toxic bigint"
)
_LIKELIHOOD_SCHEMA = "n_tokens bigint, ordinary_loglik double, toxic_loglik double"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, a flat array of indices into them, and each text's token count.

    The array starts with an end-of-text token, and every text is terminated by one.
    """
    raw = TokenizedTexts.split(texts)
    normalized = TokenizedTexts.split(
        strip_punctuation(pc.utf8_lower(raw.vocabulary), _WORD.findall)
    )
    words = normalized.vocabulary
    segmented = pc.utf8_replace_slice(words, STEM_LETTERS, STEM_LETTERS, " -")
    subwords = TokenizedTexts.split(
        pc.if_else(pc.greater(pc.utf8_length(words), STEM_LETTERS), segmented, words)
    )
    tokens = raw.through(normalized.through(subwords))
    hashes = np.append(hash_strings(tokens.vocabulary), hash_strings(pa.array([" "])))
    token_ids = np.insert(
        tokens.codes, lengths_to_offsets(tokens.lengths), len(hashes) - 1
    )
    return hashes, token_ids, tokens.lengths + 1


class KneserNeyPair(NamedTuple):
    """Parameters of both language models as natural logarithms, with one column per class.

    `unigram_logs` and `backoff_logs` have one row per token, plus a final out-of-vocabulary row.
    """

    tokens: pd.Index
    unigram_logs: np.ndarray
    backoff_logs: np.ndarray
    bigrams: pd.Index
    bigram_logs: np.ndarray

    def likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count and its log-likelihood under each class."""
        hashes, token_ids, lengths = _tokenize(texts)
        token_idx = self.tokens.get_indexer(hashes)[token_ids]
        bigram_idx = self.bigrams.get_indexer(
            chain_hashes(hashes[token_ids[:-1]], hashes[token_ids[1:]])
        )
        known_positions = np.flatnonzero(bigram_idx >= 0)
        columns = {"n_tokens": lengths}
        for k, name in enumerate(_CLASSES):
            log_probs = (
                self.backoff_logs[:, k][token_idx[:-1]]
                + self.unigram_logs[:, k][token_idx[1:]]
            )
            log_probs[known_positions] = self.bigram_logs[:, k][
                bigram_idx[known_positions]
            ]
            columns[f"{name}_loglik"] = run_sums(log_probs, lengths)
        return pa.record_batch(columns).to_struct_array()


class ToxicityModel(NamedTuple):
    """The two language models and the logistic regression coefficients that calibrate their margin.

    Every neutral token slightly lowers the margin; `length_slope` corrects for this length bias.
    """

    models: KneserNeyPair
    slope: float
    length_slope: float
    intercept: float


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _is_significant(counts: np.ndarray, proportions: np.ndarray) -> np.ndarray:
    """Return whether each row's counts differ significantly from `proportions`, using a G-test."""
    expected = counts.sum(axis=1, keepdims=True) * proportions
    eps = np.finfo(float).eps
    return (
        2 * (counts * np.log((counts + eps) / (expected + eps))).sum(axis=1)
        >= G_TEST_THRESHOLD
    )


def _pool_insignificant_counts(
    counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    expected = counts.sum(axis=1, keepdims=True) * proportions
    return np.where(_is_significant(counts, proportions)[:, None], counts, expected)


def _apply_discount(counts: np.ndarray) -> np.ndarray:
    """Subtract the discount from each row's total, split proportionally between the classes."""
    return counts * (1 - DISCOUNT / counts.sum(axis=1, keepdims=True))


def _class_counts(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in _CLASSES]).astype(float)


def _estimate_kneser_ney(
    unigrams: pa.Table, bigrams: pa.Table, totals: np.ndarray
) -> KneserNeyPair:
    """Estimate smoothed probabilities for frequent n-grams, leaving the rare mass to the backoff."""
    tokens = pd.Index(unigrams["token"].to_numpy().view(np.uint64))
    counts = _class_counts(unigrams)
    # Exclude discriminative tokens when estimating the class proportions of a neutral token.
    neutral_counts = (
        totals
        + 1
        - counts[_is_significant(counts, _normalize_counts(totals + 1))].sum(axis=0)
    )
    proportions = _normalize_counts(neutral_counts)
    continuations = _pool_insignificant_counts(counts, proportions)
    pooled_counts = counts.sum(axis=1, keepdims=True)
    rare_token_count = totals.sum() - counts.sum() + 1
    pooled_probs = np.vstack([pooled_counts, [[rare_token_count]]]) / (totals.sum() + 1)
    discounted_probs = np.vstack([_apply_discount(continuations), [[0, 0]]])
    discounted_probs /= continuations.sum(axis=0) + rare_token_count * proportions
    unigram_probs = discounted_probs + (1 - discounted_probs.sum(axis=0)) * pooled_probs

    prev_hashes, token_hashes = (
        bigrams[name].to_numpy().view(np.uint64) for name in ("before", "token")
    )
    history_idx = tokens.get_indexer(prev_hashes)
    token_idx = tokens.get_indexer(token_hashes)
    counts = _pool_insignificant_counts(
        _class_counts(bigrams), _normalize_counts(continuations)[token_idx]
    )
    rare_counts = np.append(unigrams["rare_followers"].to_numpy(), 0)
    history_totals = (rare_counts[:, None] + 1) * proportions
    backoff_mass = history_totals.copy()
    np.add.at(history_totals, history_idx, counts)
    np.add.at(backoff_mass, history_idx, counts - _apply_discount(counts))
    backoff = backoff_mass / history_totals
    bigram_probs = (
        _apply_discount(counts) / history_totals[history_idx]
        + backoff[history_idx] * unigram_probs[token_idx]
    )
    bigram_hashes = pd.Index(chain_hashes(prev_hashes, token_hashes))
    return KneserNeyPair(
        tokens,
        np.log(unigram_probs),
        np.log(backoff),
        bigram_hashes,
        np.log(bigram_probs),
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]):
    """Yield per-class counts of the distinct (preceding token, bigram) pairs in each block."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        hashes, token_ids, lengths = _tokenize(block["text"])
        prev_hashes = hashes[token_ids[:-1]]
        token_hashes = hashes[token_ids[1:]]
        context_hashes = np.where(
            prev_hashes == hashes[-1], hashes[-1], np.roll(prev_hashes, 1)
        )
        codes, uniques = pd.factorize(
            chain_hashes(chain_hashes(context_hashes, prev_hashes), token_hashes)
        )
        positions = np.empty(len(uniques), np.int64)
        positions[codes] = np.arange(len(codes))
        is_toxic = np.repeat(block["toxic"].to_numpy() == 1, lengths)
        yield pa.record_batch(
            {
                "context": context_hashes[positions].astype(np.int32),
                "before": prev_hashes[positions].view(np.int64),
                "token": token_hashes[positions].view(np.int64),
                "ordinary": np.bincount(codes[~is_toxic], minlength=len(uniques)),
                "toxic": np.bincount(codes[is_toxic], minlength=len(uniques)),
            }
        )


def _fit_models(sample_df: DataFrame, min_count: int) -> KneserNeyPair:
    class_sums = [F.sum(name).alias(name) for name in _CLASSES]
    pooled_count = col("ordinary") + col("toxic")
    proportions = [(col(name) / pooled_count).alias(name) for name in _CLASSES]
    bigrams_df = checkpoint_step(
        sample_df.mapInArrow(_count_bigrams, _OCCURRENCE_SCHEMA)
        .groupBy("context", "before", "token")
        .agg(*class_sums)
        .select("before", "token", *proportions)
        .groupBy("before", "token")
        .agg(*class_sums, count("*").alias("count"))
    )
    is_frequent = col("count") >= min_count
    token_counts_df = bigrams_df.select("token", "count", *proportions)
    rare_counts_df = bigrams_df.where(~is_frequent).select(
        col("before").alias("token"), col("count").alias("rare_followers")
    )
    unigrams_df = (
        token_counts_df.unionByName(rare_counts_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("token")
        .agg(
            *class_sums,
            *(F.sum(name).alias(name) for name in ("count", "rare_followers")),
        )
    )
    totals = np.array(
        [total or 0.0 for total in token_counts_df.agg(*class_sums).first()]
    )
    frequent_ngrams = (
        df.where(is_frequent).toArrow() for df in (unigrams_df, bigrams_df)
    )
    return _estimate_kneser_ney(*frequent_ngrams, totals)


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_texts: int, max_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a capped, hash-based sample of distinct labelled texts and the unsampled class sizes."""
    labels_df = labels_df.where(col("toxic").cast("int").isin(0, 1))
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    docs_df = select_id_and_text(docs_df).withColumn("draw", xxhash64("text"))
    candidates_df = checkpoint_step(
        docs_df.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .where(col("bytes") <= max_bytes)
        .join(labels_df, "doc_id")
        .groupBy("toxic", "draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_sizes = dict(candidates_df.groupBy("toxic").count().collect())
    class_samples = []
    for label in range(len(_CLASSES)):
        class_sample = (
            candidates_df.where(col("toxic") == label)
            .orderBy("draw")
            .limit(max_texts)
            .toArrow()
        )
        class_samples.append(
            class_sample.filter(
                np.cumsum(class_sample["bytes"].to_numpy()) <= max_bytes
            )
        )
    sample_keys_df = broadcast(
        docs_df.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    )
    sample_df = (
        docs_df.join(sample_keys_df, ["doc_id", "draw"])
        .select("toxic", "text")
        .distinct()
    )
    return checkpoint_step(sample_df), np.array(
        [class_sizes.get(0, 0), class_sizes.get(1, 0)]
    )


def _compute_log_likelihoods(
    spark: SparkSession, models: KneserNeyPair, text: Column
) -> Column:
    broadcast_models = spark.sparkContext.broadcast(tuple(models))

    @arrow_udf(_LIKELIHOOD_SCHEMA)
    def likelihoods(texts: pa.Array) -> pa.Array:
        model_pair = KneserNeyPair(*broadcast_models.value)
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        return pa.concat_arrays(
            [model_pair.likelihoods(block["text"]) for block in blocks]
        )

    return likelihoods(text)


def _compute_logistic_features(likelihoods: Column) -> tuple[Column, Column]:
    """Return the length-normalised margin and the ratio of token count to smoothed length."""
    length = likelihoods["n_tokens"] + PRIOR_TOKENS
    return (
        likelihoods["toxic_loglik"] - likelihoods["ordinary_loglik"]
    ) / length, likelihoods["n_tokens"] / length


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> list[float]:
    """Fit a logistic regression by Newton's method, reweighting classes to their unsampled sizes.

    Weak L2 regularisation keeps the slopes finite when the classes are perfectly separable.
    """
    sample_sizes = np.bincount(labels, minlength=len(_CLASSES))
    if not sample_sizes.all():
        return [0.0, 0.0, float("inf") if sample_sizes[1] else float("-inf")]
    mean = features.mean(axis=0)
    scale = np.array([features[:, 0].std() or 1.0, 1.0])
    features = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = (
        (class_sizes / sample_sizes)[labels] * sample_sizes.sum() / class_sizes.sum()
    )
    coefficients = np.zeros(3)
    penalty = np.diag([0.1, 0.1, 1e-6])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (weights * (labels - probs)) - penalty @ coefficients
        hessian = (features.T * weights * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max() / 2)
    slopes = coefficients[:-1] / scale
    return [*slopes.tolist(), float(coefficients[-1] - slopes @ mean)]


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_texts: int = 50_000,
    max_bytes: int = 32 << 20,
    min_count: int = 3,
) -> ToxicityModel:
    """Fit a model on documents (`doc_id`, `text`) and their 0/1 labels (`doc_id`, `toxic`).

    Each class is downsampled to at most `max_texts` distinct, untruncated texts and `max_bytes` of
    text. This bounds the model, which stores n-grams with a sample count of at least `min_count`.

    Null ids and labels are ignored, and conflicting labels resolve to 1. Texts are deduplicated per
    class. If only one class is labelled, it is always predicted; with no labels, nothing is toxic.
    """
    sample_df, class_sizes = _sample_training_data(
        docs_df, labels_df, max_texts, max_bytes
    )
    models = _fit_models(sample_df, min_count)
    likelihoods = _compute_log_likelihoods(docs_df.sparkSession, models, col("text"))
    scored_df = sample_df.select("toxic", likelihoods.alias("found"))
    labels, *features = (
        scored_df.select("toxic", *_compute_logistic_features(col("found")))
        .toArrow()
        .columns
    )
    coefficients = _fit_logistic_regression(
        np.column_stack(features), labels.to_numpy(), class_sizes
    )
    return ToxicityModel(models, *coefficients)


def _add_scores(
    docs_df: DataFrame, model: ToxicityModel, passthrough_col: Column
) -> DataFrame:
    likelihoods = _compute_log_likelihoods(
        docs_df.sparkSession, model.models, text_or_empty()
    )
    likelihoods_df = docs_df.select(
        passthrough_col, with_pushdown_barrier(likelihoods.alias("found"))
    )
    margin, length_ratio = _compute_logistic_features(col("found"))
    logit = model.slope * margin + model.length_slope * length_ratio + model.intercept
    return likelihoods_df.withColumn("score", 1 / (1 + exp(-logit)))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `predicted` and both log-likelihoods for each row.

    The score depends only on the text, which is never truncated. Null text is treated as empty and
    scored on its end-of-text token. A score equal to `threshold` predicts 1. There is exactly one
    output row per input row, including duplicates and null doc_ids. No shuffle is needed.
    """
    predicted = (col("score") >= threshold).cast("int")
    scored_df = _add_scores(docs_df, model, col("doc_id"))
    return scored_df.select("doc_id", "score", predicted.alias("predicted"), "found.*")


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` classifies as non-toxic, preserving all columns."""
    scored_df = _add_scores(docs_df, model, struct("*").alias("doc"))
    return scored_df.where(col("score") < threshold).select("doc.*")
