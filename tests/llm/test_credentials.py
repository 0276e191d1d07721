"""Compare secret detection with regex and brute-force references. All credentials are fake."""

import hashlib
import random
import re

import pytest

from statmirror.llm import credentials, jobs
from statmirror.llm.tables import read_table
from tests.llm.support import EDGE_CASE_DOCS, make_df, with_conflicting_columns
from tests.support.compare import assert_rows_equal

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
SECRET_ACCESS_KEY = "madeUp/0" * 5
SECRET_ASSIGNMENT_PATTERN = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_baseline_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def test_base_rule_spans_match_python_regex(spark):
    rng = random.Random(8)
    fragments = [
        *"token Secret PASSWD api_key apikey paſſword toKen AKIA abc".split(),
        *" :=:=\"'\n\U0001f600é",
        "0123456789ab",
        "ABCD0123",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=120))) for n in range(400)
    ] + EDGE_CASE_DOCS
    rows.append((400, "secret:token:abcdefg " + f"token={ACCESS_KEY_ID} " * 3000))
    results = credentials.find_secrets(
        with_conflicting_columns(make_df(spark, rows))
    ).collect()
    base_kinds = {rule.kind for rule in credentials.BASE_RULES}
    spans = [
        (
            row.doc_id,
            [(f.kind, f.start, f.end) for f in row.findings if f.kind in base_kinds],
        )
        for row in results
    ]
    assert sorted(spans, key=repr) == sorted(
        ((n, find_baseline_spans(t)) for n, t in rows), key=repr
    )


def test_weak_candidates_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"see {SECRET_ACCESS_KEY} here": [],
        "user=ada host=db.example": [],
        "pwd=x pin=1": [],
        f"{ACCESS_KEY_ID}\n{SECRET_ACCESS_KEY}": [ACCESS_KEY_ID, SECRET_ACCESS_KEY],
        f"{ACCESS_KEY_ID}\n \n{SECRET_ACCESS_KEY}": [ACCESS_KEY_ID],
        f"{ACCESS_KEY_ID}\n[other]\n{SECRET_ACCESS_KEY}": [ACCESS_KEY_ID],
        f"{ACCESS_KEY_ID}{' ' * 200}{SECRET_ACCESS_KEY}": [
            ACCESS_KEY_ID,
            SECRET_ACCESS_KEY,
        ],
        f"{ACCESS_KEY_ID}{' ' * 201}{SECRET_ACCESS_KEY}": [ACCESS_KEY_ID],
        f"{ACCESS_KEY_ID} {'onlyletter' * 4}": [ACCESS_KEY_ID],
        "\U0001f600 Server=db;Uid=ada;Pwd=x1;": ["Server=db", "Uid=ada", "Pwd=x1"],
        "db_user: ada\npassword: madeup1": ["user: ada", "password: madeup1"],
        "sql://ada:x1@db.example:99/t": ["sql://ada:x1@db.example:99", "://ada:x1@"],
        "https://docs.example/page ada@mail.example 192.0.2.1": [],
        "ada@mail.example pw: x1 on 192.0.2.1:22": [
            "ada@mail.example",
            "pw: x1",
            "192.0.2.1:22",
        ],
        "url=https://192.0.2.1 pin=1": ["url=https://192.0.2.1", "pin=1"],
        "a_" * 200_000: [],
    }
    texts = list(cases)
    for row in credentials.find_secrets(make_df(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [text[f.start : f.end] for f in row.findings] == cases[text]


@pytest.mark.parametrize("reach", [1, 25])
def test_binned_join_matches_brute_force(spark, reach):
    rng = random.Random(reach)
    weak_rule = len(credentials.BASE_RULES)
    roles = [credentials.IDENTIFIER, credentials.SECRET, credentials.ENDPOINT]
    candidates = [
        (
            start % 2,
            start // 2000,
            start,
            start + rng.randint(1, 60),
            weak_rule,
            role,
            role,
        )
        for start, role in zip(rng.sample(range(6000), 300), rng.choices(roles, k=300))
    ]
    expected = []
    for row, scope, start, end, _, _, role in candidates:
        complements = [
            (max(other[2] - end, start - other[3], 0), other[2])
            for other in candidates
            if other[:2] == (row, scope)
            and (role == "secret") != (other[6] == "secret")
        ]
        if min(complements)[0] <= reach:
            expected.append((start, min(complements)[1]))
    schema = (
        "row int, scope int, start int, end int, rule int, kind string, role string"
    )
    linked = credentials.link_candidates(make_df(spark, candidates, schema), reach)
    assert_rows_equal(linked.select("start", "partner"), expected)


def test_job_counts_and_digests(spark, larger_dir):
    expected = []
    for doc in read_table(spark, larger_dir, "documents").collect():
        spans = find_baseline_spans(doc.text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(jobs.secret_findings(spark, larger_dir).drop("spans"), expected)


def test_empty_input(spark):
    assert credentials.find_secrets(make_df(spark, [])).count() == 0
