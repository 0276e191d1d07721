"""Compare backoff automaton scores with the smoothing formula applied token by token."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from statmirror.llm import jobs
from statmirror.llm.language_model import score_documents
from statmirror.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_DOCS,
    split_ascii_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

END_TOKEN = " "
SCORE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class ReferenceLanguageModel:
    def __init__(self, texts, order, strength):
        self.order, self.strength = order, strength
        self.follows = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.follows[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.words = [token for history, token in self.follows if not history]

    def events(self, text):
        tokens = [END_TOKEN, *split_ascii_words(text), END_TOKEN]
        for position in range(1, len(tokens)):
            yield tuple(tokens[max(0, position - self.order + 1) : position]), tokens[
                position
            ]

    def chance(self, history, token):
        if not history:
            return (self.follows[(), token] + 1) / (
                self.histories[()] + len(self.words) + 1
            )
        prior = self.strength * self.chance(history[1:], token)
        return (self.follows[history, token] + prior) / (
            self.histories[history] + self.strength
        )

    def row(self, text):
        ngrams = list(self.events(text))
        return (
            len(ngrams),
            sum(self.follows[(), token] > 0 for _, token in ngrams),
            self.histories[()],
            math.fsum(math.log10(self.chance((), token)) for _, token in ngrams),
            math.fsum(math.log10(self.chance(*ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize(
    "order, block_bytes, max_fan_out",
    [(1, 5000, 99), (2, 1, 3), (3, 700, 6), (5, 1 << 20, 99)],
)
def test_scores_match_reference_model(spark, order, block_bytes, max_fan_out):
    rows = [
        (n, generate_text(n % 25, n * 7 % 300, 60)) for n in range(40)
    ] + EDGE_CASE_DOCS
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    model = ReferenceLanguageModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order, 2.5
    )
    docs = with_conflicting_columns(make_df(spark, rows))
    train_filter = col("doc_id") % 3 != 0
    scores = score_documents(
        docs, train_filter, order, 2.5, block_bytes, 2000, max_fan_out
    )
    assert_rows_equal(
        scores.select("doc_id", "trained", *SCORE_COLUMNS),
        [
            (doc_id, is_train, *model.row(text))
            for (doc_id, text), is_train in zip(rows, train_mask)
        ],
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel([generate_text(n, 50, 12) for n in range(5)], 3, 2.5)
    for history in [*model.histories, ("never", "seen")]:
        probabilities = [
            model.chance(history, token) for token in [*model.words, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(make_df(spark, []), lit(True)).count() == 0
    scores = score_documents(make_df(spark, [(1, "a b")]), lit(False))
    assert_rows_equal(
        scores.select(*SCORE_COLUMNS, "perplexity"), [(3, 0, 0, 0.0, 0.0, 1.0)]
    )


def test_job_beats_unigrams_on_held_out_documents(spark, generated_dir):
    docs = read_table(spark, generated_dir, "documents").collect()
    held_out = {
        doc.doc_id: zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs
    }
    model = ReferenceLanguageModel(
        [doc.text for doc in docs if not held_out[doc.doc_id]], 3, 1000
    )
    expected = [
        (doc.doc_id, held_out[doc.doc_id], *model.row(doc.text)) for doc in docs
    ]
    scores = jobs.language_model_scores(spark, generated_dir)
    assert_rows_equal(scores.select("doc_id", "held_out", *SCORE_COLUMNS), expected)
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in expected
            if is_held_out
        )
        > 0
    )
