"""An inverted index from trigrams to documents, and Boolean queries against it."""

import itertools
import operator
import re
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.trigram_query import Query


def postings(docs: DataFrame, vocabulary: Collection[str] | None = None) -> DataFrame:
    """Return a (``trigram``, ``doc_id``) row for each distinct lowercase trigram in each ``text``.

    Without a ``vocabulary``, all ASCII trigrams are indexed. That index can serve any later query
    and is worth storing sorted by trigram. With one, the index is a tiny fraction of the corpus size.
    """
    pattern = (
        r"\p{ASCII}{3}"
        if vocabulary is None
        else _build_trie_pattern(sorted(vocabulary))
    )
    matches = F.regexp_extract_all("text", F.lit(f"(?i)(?=({pattern}))"), 1)
    trigrams = F.array_distinct(F.transform(F.array_distinct(matches), F.lower))
    # With a plain explode, Spark would infer a non-empty filter that runs the regex a second time.
    exploded = docs.select(F.explode_outer(trigrams).alias("trigram"), "doc_id")
    return exploded.dropna(subset="trigram")


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the ``names`` of the matching queries.

    Postings for all queried trigrams are read once and intersected per document, so the long
    posting list of a common trigram is never collected in a single task.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams = F.col("trigrams")
    matched_names = [
        F.when(_query_to_predicate(query, doc_trigrams), name)
        for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", F.array_compact(F.array(*matched_names)).alias("names"))
        .filter(F.size("names") > 0)
    )


def _query_to_predicate(query: Query | str, trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    predicates = [_query_to_predicate(part, trigrams) for part in query.parts]
    return reduce(
        operator.and_ if query.needs_all else operator.or_,
        predicates,
        F.lit(query.needs_all),
    )


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if strings == [""]:
        return ""
    branches = [
        re.escape(first_char) + _build_trie_pattern([string[1:] for string in group])
        for first_char, group in itertools.groupby(strings, operator.itemgetter(0))
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"
