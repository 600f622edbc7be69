"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII. The analysis is conservative: unsupported constructs are assumed to match anything, so a
query may produce false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# Subpatterns that can match more strings than this are not enumerated.
_MAX_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """An AND of ``parts`` if ``needs_all``, otherwise an OR. Each part is a trigram or subquery."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


# The query for a pattern with no required trigrams.
MATCH_ALL = Query(True, frozenset())


def regex_to_query(pattern: str) -> Query:
    """Return a pattern's query, or ``MATCH_ALL`` if its syntax differs between Java and Python."""
    try:
        with warnings.catch_warnings(action="error"):
            return _analyse_sequence(_parser.parse(pattern)).query
    except (re.error, FutureWarning, _AmbiguousPatternError):
        return MATCH_ALL


class _AmbiguousPatternError(Exception):
    """Raised for syntax that Java, which executes the pattern, may interpret differently."""


class _RegexInfo(NamedTuple):
    """The exact ``strings`` a subpattern matches (None if too many or unknown) and its query."""

    strings: set[str] | None
    query: Query


_UNKNOWN = _RegexInfo(None, MATCH_ALL)


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    operands = set(queries)
    if MATCH_ALL in operands and not needs_all:
        return MATCH_ALL
    operands.discard(MATCH_ALL)
    return (
        operands.pop() if len(operands) == 1 else Query(needs_all, frozenset(operands))
    )


def _analyse_strings(strings: set[str]) -> _RegexInfo:
    trigram_sets = {
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    }
    minimal_queries = [
        Query(True, trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    ]
    return _RegexInfo(
        strings if len(strings) <= _MAX_STRINGS else None,
        _combine_queries(False, minimal_queries),
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    exact, clauses = {""}, []
    for strings, query in map(_analyse_node, nodes):
        if strings and len(exact) * len(strings) <= _MAX_STRINGS:
            exact = {prefix + suffix for prefix in exact for suffix in strings}
        else:
            clauses += [_analyse_strings(exact).query, query]
            exact = strings or {""}
    return (
        _RegexInfo(
            None, _combine_queries(True, [*clauses, _analyse_strings(exact).query])
        )
        if clauses
        else _analyse_strings(exact)
    )


def _analyse_node(node: tuple) -> _RegexInfo:
    match node:
        case (syntax.LITERAL, _):
            return _analyse_char_class([node])
        case (syntax.IN, members) if (syntax.LITERAL, ord("[")) in members:
            raise _AmbiguousPatternError
        case (syntax.IN, members):
            return _analyse_char_class(members)
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return _analyse_strings({""})
        case (syntax.SUBPATTERN, (*_, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _analyse_sequence(inner)
        case (syntax.BRANCH, (_, branches)):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_count, max_count, inner),
        ):
            return _analyse_repeat(list(inner), min_count, max_count)
    return _UNKNOWN


def _analyse_char_class(members: list[tuple]) -> _RegexInfo:
    characters = set()
    for member in members:
        match member:
            # In Java, \v matches any vertical whitespace.
            case (syntax.LITERAL, code) if code < 128 and code != ord("\v"):
                characters.add(chr(code).lower())
            case (syntax.RANGE, (low, high)) if high < 128:
                characters.update(chr(code).lower() for code in range(low, high + 1))
            case _:
                return _UNKNOWN
    return _analyse_strings(characters)


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.strings for branch in branches):
        return _analyse_strings(set().union(*(branch.strings for branch in branches)))
    return _RegexInfo(
        None, _combine_queries(False, [branch.query for branch in branches])
    )


def _analyse_repeat(inner: list[tuple], min_count: int, max_count: int) -> _RegexInfo:
    if (min_count, max_count) == (0, 1):
        return _analyse_alternation([_analyse_sequence(inner), _analyse_strings({""})])
    # Repetitions beyond the third add no new trigrams.
    required = _analyse_sequence(inner * min(min_count, 3))
    return required if min_count == max_count <= 3 else _RegexInfo(None, required.query)
