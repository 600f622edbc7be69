"""Find and redact passwords, keys and tokens, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query and evaluated against an inverted index.
The pattern then runs only on documents that match its query. A rule without required trigrams runs
on every document. Adding a rule is therefore cheap as long as its pattern contains literal text.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import trigram_index, trigram_query
from logweir.llm.columns import let, temp_column_name, prefix_scan
from logweir.scratch import materialize

_SECRETS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"

# Seeking to a code point takes time linear in its offset, so long texts are split into blocks.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    A match is dropped, and not rescanned, if its ``group`` is shorter than ``min_length``. The
    pattern must not match an empty string or use non-ASCII case folding.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Provider-independent secret patterns.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Secret formats documented by standards and providers.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"(?<!\w)Bearer [\w.~+/-]{20,}+=*+"),
    Rule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
    Rule("github", r"(?<!\w)(?:gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_\w{22,}+)"),
    Rule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}+"),
    Rule("google", r"(?<!\w)AIza[\w-]{35}(?![\w-])"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each match in ``text``.

    Offsets are zero-based code points, end-exclusive. Matches are ordered by start, then by rule;
    matches of different rules may overlap. A null text has no matches. Each row is scanned
    independently, even if its ``doc_id`` is duplicated; a row with a null id is scanned with every
    rule. ``index`` is a precomputed :func:`trigram_index.postings` of these documents; by default
    one is built for only the rules' trigrams. The texts are not shuffled if there are few
    candidates or ``docs`` is bucketed by id.
    """
    return _with_secrets(docs, "secrets", rules, index)


def redact(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace each :func:`scan` match in ``text`` with ``marker``, merging overlapping matches.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    secrets = temp_column_name("secrets")
    redacted = F.when(
        F.size(secrets) > 0, _redact_text(F.col("text"), F.col(secrets), marker)
    )
    scanned = _with_secrets(docs, secrets, rules, None)
    return scanned.withColumn("text", redacted.otherwise(F.col("text"))).drop(secrets)


def _with_secrets(
    docs: DataFrame, output_col: str, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("each rule needs a kind of its own")
    queries = {rule.kind: trigram_query.regex_to_query(rule.pattern) for rule in rules}
    prefilters = {
        kind: query
        for kind, query in queries.items()
        if query != trigram_query.MATCH_ALL
    }
    join_key = temp_column_name("key")
    kinds_col = temp_column_name("suspected")
    if prefilters:
        if index is None:
            vocabulary = set().union(
                *(query.trigrams() for query in prefilters.values())
            )
            index = trigram_index.postings(docs, vocabulary)
        candidates = materialize(trigram_index.candidates(index, prefilters)).toDF(
            join_key, kinds_col
        )
        docs = docs.join(candidates, F.col("doc_id") == F.col(join_key), "left")

    empty_array = F.array().cast(_SECRETS_TYPE)
    rule_matches = []
    for rule_index, rule in enumerate(rules):
        matches = _matches(F.col("text"), rule, rule_index)
        if rule.kind in prefilters:
            is_candidate = F.col("doc_id").isNull() | F.array_contains(
                kinds_col, rule.kind
            )
            matches = F.when(is_candidate, matches)
        rule_matches.append(F.coalesce(matches, empty_array))
    secrets = F.transform(
        F.sort_array(F.concat(empty_array, *rule_matches)),
        lambda match: F.struct(
            *[match[field].alias(field) for field in ("kind", "start", "end")]
        ),
    )
    return docs.withColumn(output_col, secrets).drop(join_key, kinds_col)


def _matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return a rule's matches, or null if none. Offsets are prefix sums of gap and match sizes."""

    def group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group), F.length
        )

    def to_secret_struct(match: Column) -> Column:
        fields = [
            match["end"] - match["length"],
            F.lit(rule_index),
            match["end"],
            F.lit(rule.kind),
        ]
        return F.struct(*fields)

    def locate_matches(lengths: Column) -> Column:
        gaps = F.slice(
            F.transform(F.split(text, rule.pattern), F.length), 1, F.size(lengths)
        )
        matches = F.arrays_zip(
            prefix_scan(
                F.zip_with(gaps, lengths, lambda gap, length: gap + length),
                operator.add,
            ),
            lengths,
            group_lengths(rule.group) if rule.group else lengths,
        ).cast("array<struct<end: int, length: int, tested: int>>")
        valid = F.filter(matches, lambda match: match["tested"] >= rule.min_length)
        return F.when(
            F.size(lengths) > 0,
            F.transform(valid, to_secret_struct).cast(_SECRETS_TYPE),
        )

    return let(group_lengths(0), locate_matches)


def _redact_text(text: Column, secrets: Column, marker: str) -> Column:
    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        first = (start / _BLOCK_SIZE).cast("int")
        last = (end / _BLOCK_SIZE).cast("int")
        joined_blocks = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(joined_blocks, start % _BLOCK_SIZE + 1, end - start)

    def extract_gaps(blocks: Column) -> Column:
        """Return the text before each secret (null on overlap) and after the last one."""
        return F.zip_with(
            F.array_prepend(prefix_scan(secrets["end"], F.greatest), 0),
            F.array_append(secrets["start"], F.length(text)),
            lambda start, end: F.when(
                start <= end, extract_substring(blocks, start, end)
            ),
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    return F.array_join(let(blocks, extract_gaps), marker)
