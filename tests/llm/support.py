"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc row node block score found spans pattern text_hash length start ids kind value trained
    component_id leads copies matches gaps mentions parts width n_links _place
    _word _bits _key_doc_id _key_text_hash
""".split()


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from the rows, with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(seed, num_words, vocabulary=400):
    """Generate random text with Zipf-distributed word frequencies."""
    rng = random.Random(vocabulary)
    letters = "abcdeéfgilmnorstu"
    word_pool = [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(vocabulary)
    ]
    weights = [1 / (rank + 1) for rank in range(vocabulary)]
    return " ".join(random.Random(seed).choices(word_pool, weights, k=num_words))


def split_ascii_words(text):
    """Split text on ASCII whitespace, lowercasing only A to Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def find_component_min_ids(ids, has_edge):
    """Return the minimum ID in each index's connected component, with edges given by `has_edge`."""
    components = [{node} for node in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        min((ids[n] for n in nodes if ids[n] is not None), default=None)
        for nodes in components
    ]


EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "  ÉCOLE École\u00a0école\u2003x\x1fy\x00z \U0001f600 \n\n"),
    (9006, "said twice over"),
    (9006, "said twice over"),
    (9007, "one id with two texts"),
    (9007, "two texts for one id here"),
    (None, "a row without any id"),
    (-5, generate_text(5, 40_000)),
]

# Fragments that exercise edge cases in token boundary detection.
_FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.,<|0189éЖ中\U0001f600\u0301\x00",
    *"a the word 's 'll ll ing <|endoftext|> endoftext|>".split(),
]


def generate_edge_case_text(rng, max_fragments):
    """Generate random text mixing whitespace, contractions, Unicode scripts and special tokens."""
    return "".join(rng.choices(_FRAGMENTS, k=rng.randint(0, max_fragments)))
