"""Detect licences by sentence matching, using only built-in Spark functions and no shuffle.

Follows German, Manabe and Inoue (2010). A text is split into sentences, those with a legal keyword
are normalised and mapped to the ids of known licence sentences, and the sequence of ids is matched
against ordered rules. Matching ignores line wrapping, comment markers and case, but is sensitive
to added or missing clauses.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import license_rules
from logweir.llm.columns import let, temp_column_name
from logweir.llm.license_rules import Rule

UNKNOWN = "Unknown"
DENIED = "Denied"

# Split at end punctuation (except after common abbreviations) and at blank or marker-only lines.
_SENTENCE_END = (
    r"[.!?\n](?:(?<=[.!?])(?<!\b(?i:v|ver|inc|ltd|no)\.)\s|(?<=\n)[ \t\r*#/;]*+\n)"
)

_NORMALISATION_RULES = (
    ("©", " copyright "),
    ("licence", "license"),
    (r"[^a-z0-9]+", " "),
    (r"(?:\b|(?<=gpl))(?:v|ver) ?(?=\d)", " version "),
    (r" {2,}", " "),
)


def scan(
    docs: DataFrame,
    rules: Sequence[Rule] = license_rules.RULES,
    sentence_patterns: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
) -> DataFrame:
    """Detect licences in the full ``text`` of each row.

    Adds these columns, replacing any with the same names:

    - ``sentence_ids``: the ids of the legal sentences in order, with ``Unknown`` for an
      unrecognised sentence and ``Denied`` for one stating that a licence does not apply;
    - ``licenses``: the sorted licence names of the matching rules;
    - ``license_category``: the strictest matched category. If no rule matches, it is ``unknown``
      when part of a notice was recognised and ``none`` otherwise, including for null or empty text.

    Each row is classified independently, regardless of its id.
    """

    def classify(ids: Column) -> Column:
        has_known_id = F.exists(ids, lambda sentence_id: sentence_id != UNKNOWN)
        result = let(
            _match_rules(ids, rules), lambda matches: _classify_licenses(ids, matches)
        )
        return F.when(has_known_id, result).otherwise(
            _build_result_struct(ids, F.array(), F.lit("none"))
        )

    text = F.col("text")
    result_col = temp_column_name("findings")
    ids = F.when(
        _has_legal_keywords(text), _extract_sentence_ids(text, sentence_patterns)
    ).otherwise(F.array())
    # A generator makes Spark evaluate the result once, however often it is referenced.
    scanned = docs.withColumn(
        result_col, F.explode_outer(F.transform(F.array(ids), classify))
    )
    output_cols = ("sentence_ids", "licenses", "license_category")
    return scanned.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def _has_legal_keywords(text: Column) -> Column:
    return text.rlike(f"(?i){license_rules.LEGAL_KEYWORDS_PATTERN}")


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _extract_sentence_ids(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    def match_sentence(sentence: Column) -> Column:
        """Return all matching ids in order, as unpunctuated lists and headings are not split."""
        positions = [
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in sentence_patterns.items()
        ]
        matched_ids = F.sort_array(
            F.filter(F.array(*positions), lambda pos: pos["at"] > 0)
        )["id"]
        return F.when(
            sentence.rlike(license_rules.NEGATION_PATTERN), F.array(F.lit(DENIED))
        ).otherwise(
            let(
                matched_ids,
                lambda ids: F.when(F.size(ids) > 0, ids).otherwise(
                    F.array(F.lit(UNKNOWN))
                ),
            )
        )

    legal_sentences = F.filter(F.split(text, _SENTENCE_END), _has_legal_keywords)
    return F.flatten(
        F.transform(F.transform(legal_sentences, _normalise_sentence), match_sentence)
    )


def _match_rules(ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching rules. Matched ids become a placeholder that later rules cannot span."""

    def to_struct(rule: Rule) -> Column:
        id_patterns = [
            re.sub(r"[^?]+", r"(?:<\g<0>>)", token) for token in rule.sentences.split()
        ]
        return F.struct(
            F.lit(rule.license).alias("license"),
            F.lit(license_rules.CATEGORIES.index(rule.category)).alias("strictness"),
            F.lit("".join(id_patterns)).alias("pattern"),
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["left"], rule["pattern"], F.lit("<>"))
        updated = F.struct(
            remaining.alias("left"), F.array_append(acc["found"], rule).alias("found")
        )
        return F.when(F.regexp_like(acc["left"], rule["pattern"]), updated).otherwise(
            acc
        )

    rule_type = "struct<license: string, strictness: int, pattern: string>"
    initial = F.struct(
        F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")).alias("left"),
        F.array().cast(f"array<{rule_type}>").alias("found"),
    )
    return F.aggregate(
        F.array(*map(to_struct, rules)).cast(f"array<{rule_type}>"), initial, apply_rule
    )["found"]


def _classify_licenses(ids: Column, matches: Column) -> Column:
    strictest = F.get(
        F.lit(list(license_rules.CATEGORIES)), F.array_max(matches["strictness"])
    )
    licenses = F.sort_array(F.array_distinct(matches["license"]))
    return _build_result_struct(ids, licenses, F.coalesce(strictest, F.lit("unknown")))


def _build_result_struct(ids: Column, licenses: Column, category: Column) -> Column:
    return F.struct(
        ids.alias("sentence_ids"),
        licenses.alias("licenses"),
        category.alias("license_category"),
    )
