"""Scan text for secrets and link the parts of multipart credentials.

Some matches are secrets on their own. Others, such as a user name, a host or 40 random characters,
are too common to report unless the rest of a credential appears nearby. These weak candidates are
interval-joined with the other candidates in their scope and kept only if a complementary part is
within a maximum distance. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from statmirror.functions.rowwise import let
from statmirror.llm.tables import select_id_and_text, checkpoint_step

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class DetectionRule(NamedTuple):
    """A rule selecting the leftmost, non-overlapping `pattern` matches that contain a `check` match."""

    kind: str
    role: str
    pattern: str
    check: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;]++"""
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::\d{1,5})?"


def _build_assignment_pattern(name_pattern: str) -> str:
    """Build a regex for assignments to `name_pattern`, including prefixed names such as `db_user`."""
    return rf"(?<![A-Za-z0-9])(?=[A-Za-z_]{{2,12}}+{_ASSIGNMENT})(?i:{name_pattern}){_ASSIGNMENT}{_VALUE}"


def _build_weak_rule(role: str, pattern: str, check: str = "") -> DetectionRule:
    return DetectionRule(role, role, pattern, check)


# Always reported, regardless of context.
BASE_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        rf"^[A-Za-z_]+{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    DetectionRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, r"[0-9a-f]{24,}"),
)
# Reported only near a complementary part: user names and e-mail addresses; short passwords,
# 40 random characters and credentials embedded in URLs; hosts, URLs and IPv4 addresses.
WEAK_RULES = (
    _build_weak_rule(
        IDENTIFIER,
        _build_assignment_pattern(
            "user(?:_?name|_?id)?|uid|login|(?:client|app|key|account)_?s?id"
        ),
    ),
    _build_weak_rule(
        IDENTIFIER, rf"(?<![\p{{L}}\w.+:/-])[\p{{L}}\w.+-]{{1,64}}+@{_HOST}"
    ),
    _build_weak_rule(
        SECRET,
        _build_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd?|pin|secret|token|(?:api)?key|auth"
        ),
    ),
    _build_weak_rule(
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}+(?![A-Za-z0-9+/])",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
    ),
    _build_weak_rule(SECRET, r"://[^\s/@:]{1,255}+:[^\s/@]{1,256}+@"),
    _build_weak_rule(
        ENDPOINT, _build_assignment_pattern("host(?:name)?|server|endpoint|ur[il]")
    ),
    _build_weak_rule(
        ENDPOINT, rf"\b[a-z][a-z0-9+]{{1,31}}+://(?:[^\s/@]{{1,512}}+@)?{_HOST}"
    ),
    _build_weak_rule(
        ENDPOINT, r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?!\.?\d)"
    ),
)
RULES = BASE_RULES + WEAK_RULES

# A scope ends at a blank line, or before a section header such as `[staging]`.
_SCOPE_BREAK = DetectionRule("scope", "", r"\n(?=[\x20\t\r]*+\n|\[[^\[\]\n]{1,200}+\])")


def _find_rule_matches(rule_index: int, rule: DetectionRule) -> Column:
    """Return a rule's matches as structs of rule index, preceding gap, length and check result."""
    return let(
        regexp_extract_all("text", lit(rule.pattern), 0),
        lambda matches: zip_with(
            matches,
            when(size(matches) == 0, matches).otherwise(
                F.slice(split("text", rule.pattern), 1, size(matches))
            ),
            lambda match, gap: struct(
                lit(rule_index).alias("rule"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                match.rlike(rule.check).alias("passes"),
            ),
        ),
    )


def _scan() -> Column:
    """Return all rule matches. Base and secret rules always run; the rest run only if one matches."""
    indexed_rules = list(enumerate((*RULES, _SCOPE_BREAK)))
    primary_rules = [
        (i, rule)
        for i, rule in indexed_rules
        if rule in BASE_RULES or rule.role == SECRET
    ]
    secondary_matches = [
        _find_rule_matches(*pair) for pair in indexed_rules if pair not in primary_rules
    ]
    return let(
        concat(*(_find_rule_matches(*pair) for pair in primary_rules)),
        lambda matches: when(size(matches) == 0, matches).otherwise(
            concat(matches, *secondary_matches)
        ),
    )


def _get_rule_field(field: str) -> Column:
    return get(lit([getattr(rule, field) for rule in RULES]), "rule").alias(field)


def _extract_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate, with its span in code points and its scope index."""
    matches_df = scanned_df.select("row", posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    rule_window = Window.partitionBy("row", "rule").orderBy("pos")
    text_window = Window.partitionBy("row").orderBy("start")
    is_scope_break = col("rule") == len(RULES)
    return (
        matches_df.repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_break).over(text_window))
        .filter(col("passes") & ~is_scope_break)
        .select(
            "row",
            "scope",
            "start",
            "end",
            "rule",
            _get_rule_field("kind"),
            _get_rule_field("role"),
        )
    )


def link_candidates(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Keep base matches, and weak matches with a complement within `max_distance` characters.

    A secret complements an identifier or an endpoint, and vice versa. `partner` is the start offset
    of the nearest complement, with ties going to the earlier one. A weak candidate contained in a
    match of an earlier rule with the same role is dropped as a duplicate. The range join uses bins
    of `max_distance` characters, which bounds the comparisons per candidate for any scope size.
    """
    start, end = col("start"), col("end")

    def explode_bins(margin: int) -> Column:
        first_bin = floor((start - margin) / max_distance)
        last_bin = floor((end + margin) / max_distance)
        return explode(sequence(first_bin, last_bin)).alias("bin")

    neighbors_df = candidates_df.select(
        "row", "scope", explode_bins(0), struct("*").alias("other")
    )
    other = col("other")
    distance = greatest(other["start"] - end, start - other["end"], lit(0))
    is_complement = ((col("role") == SECRET) != (other["role"] == SECRET)) & (
        distance <= max_distance
    )
    is_contained = (
        (other["start"] <= start)
        & (end <= other["end"])
        & (other["role"] == col("role"))
    )
    nearest = F.min(
        when(is_complement, struct(distance.alias("distance"), "other.start"))
    )
    return (
        candidates_df.select("*", explode_bins(max_distance))
        .join(neighbors_df, ["row", "scope", "bin"])
        .groupBy("row", "start", "rule", "end", "kind")
        .agg(
            nearest["start"].alias("partner"),
            bool_or(is_contained & (other["rule"] < col("rule"))).alias("covered"),
        )
        .filter(
            (col("rule") < len(BASE_RULES))
            | (col("partner").isNotNull() & ~col("covered"))
        )
        .drop("covered")
    )


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return `findings` for each row of `doc_id` and `text`, sorted by start, then rule order.

    A finding has a `kind`, a `start` and an exclusive `end` in code points, and the start of its
    `partner`, if any. Each span covers the full regex match. The secret itself is not returned.

    Null and empty texts have no findings, and long texts are scanned in full. Spans of different
    kinds may overlap. Every input row produces one output row, including duplicates and rows with
    a null ID. Empty input produces empty output.
    """
    scanned_df = select_id_and_text(docs).select("doc_id", _scan().alias("matches"))
    scanned_df = checkpoint_step(
        scanned_df.withColumn("row", monotonically_increasing_id())
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", "end", "kind", "partner"))
    )
    findings = transform(sorted_findings, lambda finding: finding.dropFields("rule"))
    findings_df = (
        link_candidates(_extract_candidates(scanned_df), max_distance)
        .groupBy("row")
        .agg(findings.alias("findings"))
    )
    return (
        scanned_df.select("row", "doc_id")
        .join(findings_df, "row", "left")
        .select("doc_id", coalesce("findings", array()).alias("findings"))
    )
