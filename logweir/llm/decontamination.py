"""Find and remove passages of benchmark test items in training documents.

The items are compiled into a suffix automaton, which is broadcast so that documents are matched
map-side, without a shuffle. A benchmark too large for one automaton is processed in several passes,
each merging its matches with those of the previous pass.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm import tasks
from logweir.llm.automaton import SuffixAutomaton
from logweir.llm.columns import temp_column_name
from logweir.llm.ranges import Range, remove_ranges, merge
from logweir.scratch import SnapshotSeries

# Lower-cases A to Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, items array<string>, longest_match long,"
    " contaminated boolean, clean_text binary"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for match length, document contamination and automaton size.

    A hit is a match of ``window`` consecutive words of an item, or of a shorter item in full. A
    document is contaminated if hits cover at least ``coverage`` of its words. A new automaton is
    started at ``automaton_words`` words; each takes about 600 bytes per word in each Python worker.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    automaton_words: int = 500_000


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Annotate each row with the overlap of its ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. The
    following columns are added, replacing any existing columns with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by hits;
    - ``hit_spans``: the merged hits, as zero-based, end-exclusive word ranges;
    - ``items``: the ids of the matched items, as sorted strings;
    - ``longest_match``: the length in words of the longest hit on a single item, or 0;
    - ``contaminated``: whether there is a hit and the coverage threshold is reached;
    - ``clean_text``: the text with matched spans removed. All spans are removed from a contaminated
      document. Otherwise only spans of at least ``window`` words are, so that a short item like
      "Yes" does not fragment clean documents.

    A null text has no words and stays null. Rows are evaluated independently, regardless of id.
    Items that share an id are listed once; an item with a null id produces hits but is not listed.
    """
    sc = docs.sparkSession.sparkContext
    flagged_df, snapshots = docs, SnapshotSeries()
    previous_results = [
        F.array().cast(_SPANS_TYPE),
        F.array().cast("array<string>"),
        F.lit(0),
    ]
    broadcast_automaton = None
    for automaton in _build_automata(benchmark, config):
        if broadcast_automaton is not None:
            flagged_df = snapshots.store(flagged_df).frame
            broadcast_automaton.destroy()
        broadcast_automaton = sc.broadcast(automaton)
        flagged_df = tasks.add_text_columns(
            flagged_df,
            partial(_search, broadcast_automaton, config),
            _CONTAMINATION_SCHEMA,
            *previous_results,
        )
        previous_results = [F.col("hit_spans"), F.col("items"), F.col("longest_match")]
    return flagged_df.withColumn(
        "clean_text", F.coalesce(F.col("clean_text").cast("string"), "text")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows and remove long hits from the ``text`` of the remaining rows.

    Other columns, and rows without such a hit, are unchanged. See :func:`flag_contamination` for
    the matching rules.
    """
    row_col = temp_column_name("row")
    flagged_df = flag_contamination(
        docs.select("text", F.struct("*").alias(row_col)), benchmark, config
    )
    cleaned_row = F.col(row_col).withField("text", F.col("clean_text")).alias(row_col)
    return (
        flagged_df.filter(~F.col("contaminated"))
        .select(cleaned_row)
        .select(f"{row_col}.*")
    )


def _build_automata(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[SuffixAutomaton]:
    """Lazily build automata that together cover every item. Always yields at least one."""
    rows = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items, word_count = [], 0
    for item_id, text in rows.dropna(subset="text").toLocalIterator():
        words = bytes(text).translate(_NORMALISATION_TABLE).split()
        if items and word_count + len(words) > config.automaton_words:
            yield SuffixAutomaton(items, config.window)
            items, word_count = [], 0
        if words:
            items.append((item_id, words))
            word_count += len(words)
    yield SuffixAutomaton(items, config.window)


def _search(
    automaton: Broadcast,
    config: DecontaminationConfig,
    texts: list[bytes],
    *previous_results: list,
) -> Iterator[tuple]:
    numerator, denominator = (
        Fraction(config.coverage).limit_denominator().as_integer_ratio()
    )
    for text, previous_spans, previous_items, previous_longest in zip(
        texts, *previous_results
    ):
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        hits = automaton.value.search(words)
        spans = merge(
            hits.ranges + [(span["start"], span["end"]) for span in previous_spans]
        )
        n_hit = sum(end - start for start, end in spans)
        contaminated = n_hit > 0 and n_hit * denominator >= len(words) * numerator
        spans_to_remove = [
            span for span in spans if contaminated or span[1] - span[0] >= config.window
        ]
        yield (
            len(words),
            n_hit,
            spans,
            sorted(hits.items.union(previous_items) - {None}),
            max(hits.longest, previous_longest),
            contaminated,
            (
                _remove_spans(text, normalised, spans_to_remove)
                if spans_to_remove
                else None
            ),
        )


def _remove_spans(text: bytes, normalised: bytes, spans: list[Range]) -> bytes:
    word_offsets = [word.span() for word in _WORD.finditer(normalised)]
    return remove_ranges(
        text,
        [(word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans],
    )
