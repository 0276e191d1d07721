"""Keyed surrogates for personal data that preserve type, format, script and gender.

A surrogate is derived from an HMAC of the entity, so it is consistent across documents and cannot
be reversed without the key. A candidate that collides with another entity's original value or
surrogate is rejected and regenerated. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from statmirror.functions.rowwise import with_pushdown_barrier, let
from statmirror.llm.tables import checkpoint_step

EMAIL = "email"
PHONE = "phone"
CARD = "card"
SSN = "ssn"
IBAN = "iban"
IP_ADDRESS = "ip_address"
IPV6_ADDRESS = "ipv6_address"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary
        Monika Olivia Patricia Priya Sarah Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward George Hans
        Henry Jacques James Javier John Jose Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed
        Paul Peter Pierre Rahul Richard Robert Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Gender-specific family name suffixes. The suffix is preserved and only the stem is replaced.
GENDERED_ENDING = (
    r"(?<=\p{L}{2})(?iu:[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηήαά]ς?|sk[ia])$"
)
# Vowels and consonants to sample from, by script.
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghklmnprstvz"),
    "Cyrillic": ("аеиоуя", "бвгдзклмнпрстфхш"),
    "Greek": ("αεηιου", "βγδζθκλμνξπρστφχ"),
}
# Inclusive letter ranges to sample from for other scripts.
LETTER_RANGES = {
    "Hebrew": "את",
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Thai": "กฮ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Hangul": "가갛",
    "Han": "一丿",
}

_DIGITS = "0123456789"
_HMAC_BLOCK_BYTES = 64
# After this many collisions, assume the value space is saturated and add one character per retry.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8

Draw = Callable[[Column | int, Column | int], Column]


def build_given_name_map(key: bytes) -> dict[str, str]:
    """Map lowercase given names by a keyed cyclic permutation within each script and gender."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return successors


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def split_characters(text: Column) -> Column:
    """Split a string column into an array of code points."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split_characters(text), func), "")


def _sample_character(draw: Draw, index: Column, alphabet: Column) -> Column:
    return let(
        alphabet, lambda chars: substr(chars, draw(index, F.length(chars)) + 1, lit(1))
    )


def _get_script_letters(text: Column, is_vowel: Column) -> Column:
    """Return the vowels or consonants for the script `text` starts with, defaulting to Latin."""
    alphabets = {
        script: when(is_vowel, vowels).otherwise(consonants)
        for script, (vowels, consonants) in ALPHABETS.items()
    }
    for script, (first, last) in LETTER_RANGES.items():
        alphabets[script] = lit("".join(map(chr, range(ord(first), ord(last) + 1))))
    cases = (
        when(text.rlike(rf"^\p{{Is{script}}}"), chars)
        for script, chars in alphabets.items()
    )
    return coalesce(*cases, alphabets["Latin"])


def _generate_email(value: Column, draw: Draw, extra_chars: int) -> Column:
    """Resample letters and digits, preserving punctuation and the top-level domain."""
    prefix = concat(lit("x" * extra_chars), regexp_replace(value, r"[^.]*$", ""))

    def resample(char: Column, index: Column) -> Column:
        letters = _get_script_letters(char, index % 2 == 1)
        alphabet = when(char.rlike(r"\p{N}"), _DIGITS).when(
            char.rlike(r"\p{L}"), letters
        )
        return _sample_character(draw, index, alphabet.otherwise(char))

    return concat(_map_characters(prefix, resample), substring_index(value, ".", -1))


def _generate_number(value: Column, draw: Draw, extra_chars: int) -> Column:
    """Resample all digits. The first is 2 to 8, valid for area codes and social security numbers."""
    return _map_characters(
        concat(value, lit("0" * extra_chars)),
        lambda _, index: _sample_character(
            draw, index, when(index == 0, _DIGITS[2:9]).otherwise(_DIGITS)
        ),
    )


def _generate_card_number(value: Column, draw: Draw, extra_chars: int) -> Column:
    """Generate a card number with the original network digit and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        terms = transform(
            split_characters(reverse(payload)),
            lambda digit, index: when(
                index % 2 == 0, translate(digit, _DIGITS, "0246813579")
            )
            .otherwise(digit)
            .cast("int"),
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(payload, pmod(-total, lit(10)).cast("string"))

    middle_digits = _generate_number(substr(value, lit(3)), draw, extra_chars)
    return let(concat(left(value, lit(1)), middle_digits), append_check_digit)


def _generate_iban(value: Column, draw: Draw, extra_chars: int) -> Column:
    """Generate an IBAN with the original country and letter/digit layout, and valid check digits."""
    country = left(value, lit(2))

    def resample(char: Column, index: Column) -> Column:
        alphabet = when(char.rlike(r"\d"), _DIGITS).otherwise(string.ascii_uppercase)
        return _sample_character(draw, index, alphabet)

    def build_iban(account: Column) -> Column:
        # Letters map to 10-35, and the check digits make the number congruent to 1 modulo 97.
        digits = _map_characters(
            concat(account, country, lit("00")), lambda c, _: conv(c, 36, 10)
        )
        remainder = aggregate(
            split_characters(digits),
            lit(0),
            lambda acc, digit: (10 * acc + digit.cast("int")) % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    return let(
        _map_characters(
            concat(substr(value, lit(5)), lit("0" * extra_chars)), resample
        ),
        build_iban,
    )


def _generate_ip_address(draw: Draw, extra_chars: int) -> Column:
    """Generate a unicast IPv4 address, appending a port once the value space is saturated."""
    octets = [draw(0, 223) + 1, draw(1, 256), draw(2, 256), draw(3, 254) + 1]
    address = concat_ws(".", *octets)
    return concat_ws(":", address, draw(4, 65535) + 1) if extra_chars else address


def _generate_ipv6_address(value: Column, draw: Draw, extra_chars: int) -> Column:
    """Generate an IPv6 address, preserving zeros so that it compresses like the original.

    A zone id is appended once the value space is saturated.
    """

    def resample(char: Column, index: Column) -> Column:
        alphabet = when(index == 0, char).when(char.rlike("[1-9]"), _DIGITS[1:])
        alphabet = alphabet.when(char.rlike("[a-f]"), "abcdef")
        return _sample_character(draw, index, alphabet.otherwise(char))

    return _map_characters(
        concat(value, lit(f"%{'1' * extra_chars}" if extra_chars else "")), resample
    )


def _generate_family_name(value: Column, draw: Draw, extra_chars: int) -> Column:
    """Generate a name of alternating consonants and vowels in the original name's script."""
    length = greatest(F.length(value), lit(5)) + extra_chars
    return _map_characters(
        repeat(lit("x"), length),
        lambda _, index: _sample_character(
            draw, index, _get_script_letters(value, index % 2 == 1)
        ),
    )


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    kind, value = col("kind"), col("value")
    digest = hmac_sha256(key, concat_ws(":", kind, lit(attempt), value))
    extra_chars = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    given_name_map = create_map(
        *map(lit, itertools.chain(*build_given_name_map(key).items()))
    )

    def draw(index: Column | int, num_choices: Column | int) -> Column:
        return pmod(xxhash64("digest", lit(index)), lit(num_choices)).cast("int")

    surrogate = (
        when(kind == EMAIL, _generate_email(value, draw, extra_chars))
        .when(kind == CARD, _generate_card_number(value, draw, extra_chars))
        .when(kind == IBAN, _generate_iban(value, draw, extra_chars))
        .when(kind == IP_ADDRESS, _generate_ip_address(draw, extra_chars))
        .when(kind == IPV6_ADDRESS, _generate_ipv6_address(value, draw, extra_chars))
        .when(kind == GIVEN_NAME, given_name_map[value])
        .when(kind == FAMILY_NAME, _generate_family_name(value, draw, extra_chars))
        .otherwise(_generate_number(value, draw, extra_chars))
    )
    with_digest = entities.select(
        kind, value, with_pushdown_barrier(digest.alias("digest"))
    )
    return with_digest.select(kind, value, surrogate.alias("surrogate"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and canonical `value`.

    When candidates collide, the entity with the smallest value keeps the surrogate. Given names are
    permuted among themselves, so one may map to another name in the data, but still one-to-one.
    """
    pending = checkpoint_step(entities.select("kind", "value").distinct())
    originals = pending.filter(col("kind") != GIVEN_NAME).withColumnRenamed(
        "value", "surrogate"
    )
    join_keys = ["kind", "surrogate"]
    num_pending = pending.count()
    assigned = None
    for attempt in itertools.count():
        candidates = checkpoint_step(_generate_candidates(pending, key, attempt))
        reserved = (
            originals
            if assigned is None
            else originals.unionByName(assigned.select(*join_keys))
        )
        # Few entities need a retry, so this join order avoids shuffling the large reserved side.
        collisions = reserved.join(candidates, join_keys, "left_semi")
        available = candidates.join(collisions, join_keys, "left_anti")
        accepted = checkpoint_step(
            available.groupBy(*join_keys).agg(F.min("value").alias("value"))
        )
        assigned = accepted if assigned is None else assigned.unionByName(accepted)
        num_pending -= accepted.count()
        if not num_pending:
            return assigned
        pending = candidates.join(accepted, ["kind", "value"], "left_anti")
