"""Detect leaked credentials, including those whose parts look harmless in isolation.

Strong matches are always reported. Weak matches, such as user names, hosts and short passwords, are
too common to report alone, so they require a complementary part nearby in the same paragraph: an
identifier or endpoint near a secret, or a secret near either of those.

Only built-in Spark functions are used, and only match offsets are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from millrace.llm.corpus import stored, texts_by_id

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum distance, in characters, between two parts of the same credential.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        pattern: A Java regular expression that never matches the empty string.
        group: The capture group holding the value, which must be within the length limits.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 1
    max_length: int = 2**31 - 1


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_USER = rf"(?i)(?<![a-z])(user(?:_?name)?|login|account|client_?id|access_?key_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)"
_HOST = rf"(?i)(?<![a-z])(host(?:_?name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([a-z0-9.-]++(?::\d+)?)(?!:)"
_URL = r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]*[\w/]"""
_URL_PASSWORD = r"(?<=://)[^\s/:@]{1,64}+:([^\s/@]{1,128}+)(?=@)"
# A standalone run of 32 to 64 base64 characters containing a digit and a letter of each case.
_KEY = (
    r"(?<![\w+/])(?=[A-Za-z0-9+/]{32})(?=[\w+/]{0,63}?\d)(?=[\w+/]{0,63}?[a-z])"
    r"(?=[\w+/]{0,63}?[A-Z])[A-Za-z0-9+/]{32,64}+(?![\w+/])"
)

RULES = (
    Rule("assign", SECRET, _ASSIGNMENT, strong=True, group=2, min_length=12),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]+", strong=True, min_length=18),
    Rule("hex", SECRET, "[0-9a-f]{16,}", strong=True),
    Rule("short_secret", SECRET, _ASSIGNMENT, group=2, min_length=4, max_length=11),
    Rule("url_password", SECRET, _URL_PASSWORD, group=1),
    Rule("key", SECRET, _KEY),
    Rule("user", IDENTIFIER, _USER, group=2, min_length=2),
    Rule("host", ENDPOINT, _HOST, group=2, min_length=2),
    Rule("url", ENDPOINT, _URL),
)
BLANK_LINE = Rule("blank_line", "scope_end", r"\n[\x20\t\r]*+\n")


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Scan the full text of each document for credential parts.

    Null and empty texts have no parts. Rows with a null id are dropped and the rest are
    deduplicated by id (see `deduplicate_by_id`). Other columns are ignored, and empty input returns
    no rows.

    Returns:
        ``doc_id`` and ``parts``, sorted by ``start`` and then by ``rule``, the index in ``rules``.
        Each part also has ``end``, ``kind``, ``role``, ``strong``, ``value_length`` and ``links``:
        the nearest complementary part of each role, with ties going to the earlier one. Offsets
        are zero-based and measured in code points, and end offsets are exclusive.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    texts = texts_by_id(docs)
    candidates = stored(_assign_scopes(_find_matches(texts, [*rules, BLANK_LINE])))
    links = coalesce("links", array()).alias("links")
    part = struct(
        "start", "rule", "end", "kind", "role", "strong", "value_length", links
    )
    parts_by_doc = (
        candidates.join(
            _join_nearby_parts(candidates, reach), ["doc_id", "rule", "start"], "left"
        )
        .filter(col("strong") | col("links").isNotNull())
        .groupBy("doc_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
    )
    report = texts.select("doc_id").join(parts_by_doc, "doc_id", "left")
    return report.withColumn("parts", coalesce("parts", array()))


def _find_matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row, with offsets, per match whose value is within the rule's length limits.

    Spark returns the text of all matches but not their offsets, so these are derived from a running
    sum of the lengths of the matches and the gaps between them.
    """

    def case_by_rule(build_expr: Callable[[Rule], Column]) -> Column:
        cases = (
            when(col("rule") == i, build_expr(rule)) for i, rule in enumerate(rules)
        )
        return coalesce(*cases)

    def extract(rule: Rule, group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    matches_by_rule = posexplode(array(*(extract(rule, 0) for rule in rules)))
    segments = arrays_zip(
        case_by_rule(lambda rule: split("text", rule.pattern)).alias("gap"),
        col("match"),
        case_by_rule(lambda rule: extract(rule, rule.group)).alias("value"),
    )
    length_cols = [
        length(f"piece.{name}").alias(f"{name}_length")
        for name in ("gap", "match", "value")
    ]
    match_window = Window.partitionBy("doc_id", "rule").orderBy("number")
    return (
        texts.select("doc_id", "text", matches_by_rule.alias("rule", "match"))
        .filter(size("match") > 0)
        .select("doc_id", "rule", posexplode(segments).alias("number", "piece"))
        .select("doc_id", "rule", "number", *length_cols)
        .repartition("doc_id")
        .withColumn(
            "end", F.sum(col("gap_length") + col("match_length")).over(match_window)
        )
        .filter(
            case_by_rule(
                lambda rule: col("value_length").between(
                    rule.min_length, rule.max_length
                )
            )
        )
        .select(
            "doc_id",
            "rule",
            (col("end") - col("match_length")).alias("start"),
            "end",
            "value_length",
            case_by_rule(lambda rule: lit(rule.kind)).alias("kind"),
            case_by_rule(lambda rule: lit(rule.role)).alias("role"),
            case_by_rule(lambda rule: lit(rule.strong)).alias("strong"),
        )
    )


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """Add each match's paragraph number as ``scope`` and drop the blank-line matches."""
    is_scope_end = col("role") == BLANK_LINE.role
    scope = count_if(is_scope_end).over(Window.partitionBy("doc_id").orderBy("start"))
    return matches.withColumn("scope", scope).filter(~is_scope_end)


def _join_nearby_parts(candidates: DataFrame, reach: int) -> DataFrame:
    """Range-join each part to the nearest complementary part of each role within ``reach``.

    Intervals are joined on bins of ``reach`` characters. Each bin holds a bounded number of parts,
    so the join stays linear even for a file that contains only keys.
    """

    def explode_bins(margin: int) -> Column:
        bounds = col("start") - margin, col("end") + margin
        return explode(sequence(*(floor(bound / reach) for bound in bounds))).alias(
            "cell"
        )

    partner = struct("start", "end", "kind", "role").alias("partner")
    partners = candidates.select("doc_id", "scope", partner, explode_bins(reach))
    distance = greatest(
        expr("partner.start - end"), expr("start - partner.end"), lit(0)
    )
    is_complementary = (col("role") == SECRET) != (col("partner.role") == SECRET)
    return (
        candidates.select("*", explode_bins(0))
        .join(partners, ["doc_id", "scope", "cell"])
        .filter(is_complementary & (distance <= reach))
        .groupBy("doc_id", "rule", "start", "partner.role")
        .agg(F.min(struct(distance, "partner"))["partner"].alias("nearest"))
        .groupBy("doc_id", "rule", "start")
        .agg(sort_array(collect_list("nearest")).alias("links"))
    )
