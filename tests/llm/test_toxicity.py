"""Test held-out toxicity accuracy and normalisation of both language models. Insults are made up."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from statmirror.llm import jobs, toxicity
from statmirror.llm.batches import chain_hashes
from statmirror.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_sample_text(index):
    """Generate a text. Every fourth has a suffixed toxic stem or a toxic bigram of benign words."""
    insult = f"grobl{'aeiou'[index % 5]}n{index}" if index % 8 else "sour turnip"
    benign = f"turnip {generate_text(index, 1)} sour {generate_text(index + 1, 1)}"
    phrase = [insult, benign, "", ""][index % 4]
    return " ".join(
        f"{generate_text(3 * index + part, 25)} {phrase}" for part in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_df(
        spark, [(n, make_sample_text(n)) for n in range(400)] + EDGE_CASE_DOCS
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (9001, 0), (9006, 0), (123456, 1)]
    labels = with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA))
    return toxicity.fit_toxicity(with_conflicting_columns(docs), labels)


def test_classifies_held_out_texts_and_unseen_word_forms(spark, model):
    rows = [
        (n, make_sample_text(n).replace("groblan", "GROBLISH!"))
        for n in range(400, 600)
    ]
    scores = toxicity.score_toxicity(make_df(spark, rows), model)
    assert_rows_equal(
        scores.select("doc_id", "predicted"), [(n, int(n % 4 == 0)) for n, _ in rows]
    )


def test_probabilities_sum_to_one_in_both_models(model):
    models = model.models
    assert np.exp(models.unigram_logs).sum(axis=0) == pytest.approx([1, 1])
    tokens = models.tokens.to_numpy()
    for history in range(len(tokens)):
        log_probs = models.backoff_logs[history] + models.unigram_logs
        bigrams = models.bigrams.get_indexer(chain_hashes(tokens[[history]], tokens))
        log_probs[np.flatnonzero(bigrams >= 0)] = models.bigram_logs[
            bigrams[bigrams >= 0]
        ]
        assert np.exp(log_probs).sum(axis=0) == pytest.approx([1, 1])


def test_edge_case_rows_are_scored_and_kept(spark, model):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCS + [(None, make_sample_text(404))])
    )
    scores = [row.score for row in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("doc_id", "text"), EDGE_CASE_DOCS)


def test_toxicity_threshold_is_inclusive(spark, model):
    constant_model = model._replace(slope=0.0, length_slope=0.0, intercept=0.0)
    scores = toxicity.score_toxicity(
        make_df(spark, [(1, "any")]), constant_model, threshold=0.5
    )
    assert_rows_equal(scores.select("score", "predicted"), [(0.5, 1)])


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_df(spark, [(1, generate_text(1, 50)), (2, None)])
    model = toxicity.fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert_rows_equal(
        toxicity.score_toxicity(docs, model).select("score"), [(score,)] * 2
    )
    assert toxicity.score_toxicity(make_df(spark, []), model).count() == 0


def test_job_is_accurate_on_held_out_labels(spark, largest_dir):
    scores = jobs.toxicity_scores(spark, largest_dir).filter("held_out")
    labelled = scores.join(read_table(spark, largest_dir, "labels"), "doc_id")
    # Low-quality texts inherit the toxic label of the text they replaced, but often none of its words.
    labelled = labelled.filter("toxic = 0 or quality = 1")
    positive_rates = dict(labelled.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.01
