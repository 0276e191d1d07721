"""Canonical text templates that replace numbers, names and units with typed placeholders."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmirror.llm.batches import TokenizedTexts, strip_punctuation, hash_strings

LITERAL, NUMBER, NAME, UNIT = range(4)

# Numbers that are commonly written out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees % percent degree degrees
""".split()
# Words that are not names, even when capitalized at the start of a sentence.
FUNCTION_WORDS = """
    a after all an and are as at before but by can do does each every find for from how if in is it
    of on or so that the then there these they this to was we what when where which while who why
    with you
""".split()
# Pronouns vary with the name they refer to, so templates map them all to one placeholder.
PRONOUNS = "he she him her his hers himself herself".split()

_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[$€£¥%]")


class TokenFeatures(NamedTuple):
    """The kind, hash used for matching, and value hash of each distinct token."""

    kinds: np.ndarray
    hashes: np.ndarray
    values: np.ndarray


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into numbers, words, and currency and percent signs, skipping punctuation."""
    raw = TokenizedTexts.split(texts)
    return raw.through(
        TokenizedTexts.split(strip_punctuation(raw.vocabulary, _TOKEN.findall))
    )


def compute_token_features(tokens: pa.Array) -> tuple[TokenFeatures, TokenFeatures]:
    """Return verbatim and template token features. Only name detection is case-sensitive."""
    lowered = pc.utf8_lower(tokens)

    def to_mask(condition: pa.BooleanArray) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    def is_in(words: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(lowered, pa.array(words, lowered.type)))

    is_pronoun = is_in(PRONOUNS)
    is_numeral = to_mask(pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1)))
    is_name = to_mask(pc.utf8_is_title(tokens)) & ~is_in(FUNCTION_WORDS) & ~is_pronoun
    kinds = np.select(
        [is_numeral | is_in(NUMBER_WORDS), is_in(UNITS), is_name],
        [NUMBER, UNIT, NAME],
        LITERAL,
    ).astype(np.int8)
    verbatim_hashes = hash_strings(lowered)
    values = verbatim_hashes.copy()
    values[kinds == UNIT] = hash_strings(
        pc.utf8_rtrim(lowered.filter(kinds == UNIT), "es")
    )
    placeholders = hash_strings(pa.array(["<pronoun>", "<number>", "<name>", "<unit>"]))
    template_hashes = np.where(
        (kinds != LITERAL) | is_pronoun, placeholders[kinds], verbatim_hashes
    )
    return TokenFeatures(np.zeros_like(kinds), verbatim_hashes, values), TokenFeatures(
        kinds, template_hashes, values
    )
