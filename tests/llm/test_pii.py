"""Test that PII surrogates preserve type, format and coreference. All personal data is fake."""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from statmirror.llm import surrogates
from statmirror.llm.pii import replace_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

KEY = b"made up for the tests"
TEXTS = {
    "emails": (
        "\U0001f600 Ada.9@mail.example.org|ADA.9@MAIL.EXAMPLE.ORG|иван@почта.example|明@a.example"
    ),
    "phones": "+1 (212) 555-0100|212.555.0100|+12125550100|(212) 555-0101|+44 20 7946 0000",
    "cards": "4000 1234 5678 9010|4000123456789010!!|3700-123456-78901",
    "others": "at 192.0.2.1, then 192.0.2.1. and 078-05-1120",
    "accounts": (
        "DE00 1234 5678 9012 3456 78|DE00123456789012345678|GB00 MADE 1234 5678 9012 34 OK"
    ),
    "hosts": "2001:db8::a01|2001:0DB8:0:0:0000:0:0:0A01|[2001:db8::a01:0]:80",
    "lookalikes": "DE00 1234 is short, XX00123456789012345678 from nowhere, 2024:01:02 12:30 a time",
    "people": (
        "Maria Quill met Mr. John O'Hare-Vane. Ms. Quill, or QUILL, is Maria; Quills are not."
    ),
    "again": "Dr. Quill wrote to ada.9@mail.example.org.",
    "cyrillic": "Иван Чудаков и Анна Чудакова",
    "greek": "Ελένη Φτιαχτού",
    "clean": "Maria sails. Version 1.2.3.4.5 of 2024-01-02, pi 3.1415926535897932, +5 1, @home",
    "unbroken": f"Dr. N{'o' * 200_000}@host.example",
    "long": " ".join(
        f"{generate_text(n, 20)} user{n % 700}@host.example" for n in range(1500)
    ),
}


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def run_pii_replacement(spark, key, case_names):
    docs = make_df(
        spark, [(name, TEXTS[name]) for name in case_names], "name string, text string"
    )
    return {
        row.name: row for row in replace_personal_data(docs, key, "entities").collect()
    }


@pytest.fixture(scope="module")
def rows(spark):
    return run_pii_replacement(spark, KEY, TEXTS)


@pytest.fixture(scope="module")
def found(rows):
    return {
        name: [row.text[e.start : e.end] for e in row.entities]
        for name, row in rows.items()
    }


def test_emails_preserve_case_script_and_coreference(rows, found):
    mixed, upper, cyrillic, han = found["emails"]
    assert rows["emails"].text == "\U0001f600 " + "|".join(found["emails"])
    assert shape(mixed) == shape("Ada.9@mail.example.org") and mixed.endswith(".org")
    assert (
        mixed.upper() == upper
        and mixed.lower() == found["again"][1]
        and "example" not in mixed
    )
    assert re.fullmatch(r"[а-я]{4}@[а-я]{5}\.example", cyrillic)
    assert re.fullmatch(r"[一-鿿]@[a-z]\.example", han)


def test_numbers_preserve_format_and_coreference(rows, found):
    for name in ("phones", "cards"):
        assert shape(rows[name].text) == shape(TEXTS[name])
    national = [re.sub(r"\D", "", number)[-10:] for number in found["phones"]]
    assert national[0] == national[1] == national[2] != national[3]
    assert found["phones"][0].startswith("+1 (") and found["phones"][4].startswith(
        "+44 "
    )
    spaced, compact, amex = found["cards"]
    assert spaced.replace(" ", "") == compact and (compact[0], amex[0]) == ("4", "3")
    assert all(map(passes_luhn, found["cards"]))
    assert [e.kind for e in rows["others"].entities] == [
        "ip_address",
        "ip_address",
        "ssn",
    ]
    assert found["others"][0] == found["others"][1]


def test_ibans_preserve_country_and_format_with_valid_checksum(rows, found):
    spaced, compact, british = found["accounts"]
    assert shape(rows["accounts"].text) == shape(TEXTS["accounts"])
    assert spaced.replace(" ", "") == compact and (compact[:2], british[:2]) == (
        "DE",
        "GB",
    )
    for iban in (compact, british.replace(" ", "")):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_equivalent_ipv6_notations_map_to_same_address(rows, found):
    compressed, expanded, other = map(ipaddress.IPv6Address, found["hosts"])
    assert compressed == expanded != other and shape(rows["hosts"].text) == shape(
        TEXTS["hosts"]
    )
    assert rows["lookalikes"].text == TEXTS["lookalikes"]


def test_surrogates_differ_from_original_values(found):
    for name in ("emails", "phones", "cards", "others", "accounts", "hosts", "long"):
        assert not any(surrogate in TEXTS[name] for surrogate in found[name])


def test_person_names_preserve_gender_script_and_coreference(rows, found):
    female_name, surname, male_name, male_surname, *later_mentions = found["people"]
    assert (
        later_mentions == [surname, surname.upper(), female_name]
        and found["again"][0] == surname != "Quill"
    )
    assert female_name in set(surrogates.GIVEN_NAMES["Latin", "female"]) - {"Maria"}
    assert male_name in set(surrogates.GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert f" met Mr. {male_name} {male_surname}. Ms. " in rows["people"].text
    assert rows["people"].text.endswith("; Quills are not.")
    male_name, male_surname, female_name, female_surname = found["cyrillic"]
    assert male_name in surrogates.GIVEN_NAMES["Cyrillic", "male"]
    assert female_name in surrogates.GIVEN_NAMES["Cyrillic", "female"]
    assert (
        re.fullmatch("[А-Я][а-я]{4}ов", male_surname)
        and female_surname == male_surname + "а"
    )
    assert re.fullmatch("[Α-Ω][α-ω]+ού", found["greek"][1])


def test_clean_and_long_texts(rows, found):
    assert (rows["clean"].text, rows["clean"].entities) == (TEXTS["clean"], [])
    assert len(set(found["long"])) == 700 and found["long"][700:] == found["long"][:800]
    assert list(map(len, found["unbroken"])) == [64 + len("@host.example")]


def test_surrogates_depend_on_key_and_not_on_other_rows(spark, rows):
    assert run_pii_replacement(spark, KEY, ["again"])["again"] == rows["again"]
    assert (
        run_pii_replacement(spark, b"another", ["again"])["again"].text
        != rows["again"].text
    )


def test_surrogates_do_not_collide_in_small_value_space(spark):
    entity_rows = [("phone", str(number)) for number in range(20, 45)]
    entity_rows += [
        ("ipv6_address", f"2000:0:0:0:0:0:0:{number}") for number in range(1, 10)
    ]
    values = sorted(value for _, value in entity_rows)
    entities = make_df(spark, entity_rows * 2, "kind string, value string")
    assigned = surrogates.assign_surrogates(entities, KEY).collect()
    assert sorted(row.value for row in assigned) == values
    assert len({row.surrogate for row in assigned} - set(values)) == len(values)


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    digest = spark.range(1).select(surrogates.hmac_sha256(key, lit("é"))).first()[0]
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCS + [(None, "a@b.example")] * 2)
    )
    replaced = replace_personal_data(docs, KEY)
    assert replaced.columns == docs.columns
    assert_rows_equal(
        replaced.select(*CONFLICTING_COLUMNS).distinct(),
        [("extra",) * len(CONFLICTING_COLUMNS)],
    )
    result = [tuple(row) for row in replaced.select("doc_id", "text").collect()]
    (changed,) = set(result) - set(EDGE_CASE_DOCS)
    assert sorted(result, key=repr) == sorted(EDGE_CASE_DOCS + [changed] * 2, key=repr)
    assert changed[1] != "a@b.example"


def test_empty_input(spark):
    assert replace_personal_data(make_df(spark, []), KEY).count() == 0
