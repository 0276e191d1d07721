"""Replace personal data in text with surrogates, using only the DataFrame API.

Mentions of e-mail and IP addresses, phone, card and social security numbers, IBANs and people are
normalized to canonical values, so that `(212) 555-0100` and `+1 212.555.0100` are one entity. Each
entity maps to one surrogate across the corpus, which is then formatted to match each mention.

A person is detected by a title, or by a known given name followed by a family name. Each part of
that name is then replaced throughout the document, even where it appears on its own.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from statmirror.functions.rowwise import with_pushdown_barrier, let
from statmirror.llm.surrogates import (
    CARD,
    EMAIL,
    FAMILY_NAME,
    GENDERED_ENDING,
    GIVEN_NAME,
    GIVEN_NAMES,
    IBAN,
    IP_ADDRESS,
    IPV6_ADDRESS,
    PHONE,
    SSN,
    assign_surrogates,
    split_characters,
)
from statmirror.llm.tables import checkpoint_step
from statmirror.operators.joins import join_materialized

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"^(?:\+\d{1,3}[ .-]|\+[17]|\+\d\d|1[ .-])"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
# Entity kinds whose canonical value keeps only uppercase letters and digits, ignoring separators.
_SPACED_KINDS = (PHONE, CARD, SSN, IBAN)

# European country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}
EMAIL_PATTERN = (
    r"[\p{L}\p{M}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
)
NUMBER_PATTERNS = {
    IP_ADDRESS: rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    IPV6_ADDRESS: (
        rf"[23]\p{{XDigit}}{{3}}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{1,5}}:{_HEX_GROUP}{{1,5}})"
        r"(?!:\p{XDigit}|\.\d)"
    ),
    IBAN: "|".join(
        rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    CARD: r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    SSN: r"\d{3}-\d\d-\d{4}",
    PHONE: (
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?=(?:[ .()-]{0,2}\d){7})(?:[ .-]\(\d{1,4}\))?(?:[ .-]\d{1,8}){1,5}"
        r"|\+\d{9,15}"
    ),
}
# Titles that precede a name in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

_ALL_GIVEN_NAMES = list(itertools.chain(*GIVEN_NAMES.values()))
_NUMBER = (
    r"(?=[\d+(A-Z])(?<![A-Za-z0-9])(?=[\d+(]|[A-Z]{2}\d)"
    rf"(?:{'|'.join(NUMBER_PATTERNS.values())})(?![A-Za-z0-9])"
)
_TITLE = f"(?:{'|'.join(TITLES)})"
_NAME_WORD = (
    rf"(?!{_TITLE}(?!\p{{L}}))"
    r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?(?!\p{L})"
)
_PERSON = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:{_TITLE}\.?|{'|'.join(_ALL_GIVEN_NAMES)})(?: {_NAME_WORD}){{1,3}}"
)
_ENTITIES_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def _has_personal_data(text: Column) -> Column:
    has_email = text.contains("@") & text.rlike(EMAIL_PATTERN)
    has_number_or_name = text.rlike(rf"(?=[\d+(\p{{Lu}}])(?:{_NUMBER}|{_PERSON})")
    return text.isNotNull() & (has_email | has_number_or_name)


def _build_mention_pattern(text: Column) -> Column:
    """Build a per-document regex from the fixed patterns and the name parts found in `text`."""
    full_names = array_join(regexp_extract_all(text, lit(_PERSON), 0), " ")
    name_parts = array_distinct(regexp_extract_all(full_names, lit(_NAME_WORD), 0))
    # Sort descending so that a compound name is matched before its first part.
    return let(
        array_join(sort_array(name_parts, asc=False), "|"),
        lambda names: concat(
            lit(f"{EMAIL_PATTERN}|{_NUMBER}"),
            when(names == "", "").otherwise(
                format_string(
                    r"|(?=\p{Lu})(?<!\p{L})(?:%s|%s)(?!\p{L})", names, upper(names)
                )
            ),
        ),
    )


def _extract_mentions(split_docs: DataFrame) -> DataFrame:
    """Explode to one row per `mention`, with its `row` id, `pos` and preceding `gap` length."""
    pairs = arrays_zip(
        col("mentions").alias("mention"), transform("gaps", F.length).alias("gap")
    )
    exploded = split_docs.select("row", posexplode(F.slice(pairs, 1, size("mentions"))))
    return exploded.select("row", "pos", "col.*")


def _classify_mention(mention: Column) -> Column:
    kind = when(mention.contains("@"), EMAIL)
    for name, pattern in NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    kind = kind.when(mention.startswith("+"), PHONE)
    is_given_name = lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    return kind.when(is_given_name, GIVEN_NAME).otherwise(FAMILY_NAME)


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to eight lowercase groups without leading zeros."""
    zero_groups = repeat(lit(":0"), 8 - regexp_count(address, lit("[^:]+")))
    expanded = replace(lower(address), lit("::"), concat(zero_groups, lit(":")))
    return regexp_replace(expanded, "(?<=:)0+(?=[^:])", "")


def _canonicalize_mentions(mentions: DataFrame) -> DataFrame:
    """Split off each mention's preserved `prefix` and `suffix`, and normalize `core` to `value`."""
    kind = col("kind")
    mention = col("mention")
    core = col("core")
    prefix = regexp_extract(
        when(kind == PHONE, mention).otherwise(""), _COUNTRY_CODE, 0
    )
    family_name = when(kind == FAMILY_NAME, mention).otherwise("")
    suffix = regexp_extract(family_name, GENDERED_ENDING, 0)
    core_length = F.length(mention) - F.length("prefix") - F.length("suffix")
    value = when(kind.isin(*_SPACED_KINDS), regexp_replace(core, "[^A-Z0-9]", ""))
    value = value.when(kind == IPV6_ADDRESS, _expand_ipv6(core))
    return (
        mentions.select(
            "*", with_pushdown_barrier(_classify_mention(mention).alias("kind"))
        )
        .select(
            "*", with_pushdown_barrier(prefix.alias("prefix"), suffix.alias("suffix"))
        )
        .withColumn("core", substr(mention, F.length("prefix") + 1, core_length))
        .withColumn("value", value.otherwise(lower(core)))
    )


def _interleave(outer: Column, inner: Column) -> Column:
    return array_join(zip_with(outer, inner, lambda a, b: concat_ws("", a, b)), "")


def _format_replacement() -> Column:
    """Format the surrogate to match the separators or letter case of the original mention."""
    core = col("core")
    surrogate = col("surrogate")
    case_matched = transform(
        split_characters(surrogate),
        lambda char, index: when(
            substr(core, index + 1, lit(1)).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char),
    )
    with_separators = _interleave(split(core, "[A-Z0-9]"), split_characters(surrogate))
    is_upper = core == upper(core)
    hex_digits = translate(
        when(is_upper, upper(surrogate)).otherwise(surrogate), "0:", ""
    )
    formatted_ipv6 = _interleave(split(core, "[^0:]"), split_characters(hex_digits))
    formatted = (
        when(col("kind").isin(*_SPACED_KINDS), with_separators)
        .when(col("kind") == IPV6_ADDRESS, formatted_ipv6)
        .when(is_upper, upper(surrogate))
        .otherwise(array_join(case_matched, ""))
    )
    return concat("prefix", formatted, "suffix")


def replace_personal_data(
    docs: DataFrame, key: bytes, entities_col: str | None = None
) -> DataFrame:
    """Replace personal data in the `text` column with surrogates, leaving other columns unchanged.

    If `entities_col` is set, a column of that name is added or replaced. It lists the `kind`,
    `start` and exclusive `end` of each surrogate in the new text. Documents without personal data
    pass through without a shuffle. The key is visible in query plans, and the original values are
    written to the shared directory, so treat both as being as sensitive as the input.

    Null and empty texts are unchanged, and long texts are not truncated. No id column is required,
    and duplicate rows are preserved. When patterns match at the same offset, e-mail addresses take
    precedence over numbers, and numbers over names. Empty input returns an empty DataFrame.
    """
    text = col("text")
    packed_docs = docs.select(struct("*").alias("doc"), text)
    split_docs = checkpoint_step(
        packed_docs.filter(_has_personal_data(text))
        .select(
            "*", with_pushdown_barrier(_build_mention_pattern(text).alias("pattern"))
        )
        .select(
            monotonically_increasing_id().alias("row"),
            col("doc").withField("text", lit("")).alias("doc"),
            split(text, col("pattern")).alias("gaps"),
            regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        )
    )
    mentions = _canonicalize_mentions(_extract_mentions(split_docs))
    surrogates = assign_surrogates(mentions, key)
    length = F.length("replacement")
    end = F.sum(col("gap") + length).over(Window.partitionBy("row").orderBy("pos"))
    span = struct("kind", (col("end") - length).alias("start"), "end").alias("span")
    edits = (
        join_materialized(mentions, surrogates, ["kind", "value"], "inner")
        .select("row", "pos", "gap", "kind", _format_replacement().alias("replacement"))
        .withColumn("end", end)
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("pos", "replacement", span))).alias("edits")
        )
    )
    new_text = _interleave(col("gaps"), col("edits.replacement"))
    rewritten_docs = split_docs.join(edits, "row").select(
        col("doc").withField("text", new_text).alias("doc"),
        col("edits.span").alias("spans"),
    )
    clean_docs = packed_docs.filter(~_has_personal_data(text))
    result = rewritten_docs.unionByName(
        clean_docs.select("doc", array().cast(_ENTITIES_SCHEMA).alias("spans"))
    )
    doc_cols = [
        col("doc")[name].alias(name) for name in docs.drop(entities_col or "").columns
    ]
    return result.select(
        *doc_cols, *([col("spans").alias(entities_col)] if entities_col else [])
    )
