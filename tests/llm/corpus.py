"""Small synthetic text corpora for tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweir.llm import tasks
from logweir.sources import tables

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    bytes clean_text count contaminated fingerprint first id ids items kept key label licenses n
    n_bytes n_hit part place queue rank score secrets start text_hash trigram windows
""".split()


def prose(seed, words=60, syllables="ka lo mi ne su ta ri vo é ñu".split()):
    """Generate sentences of random pseudo-words from a seed."""
    rng = random.Random(seed)
    pseudo_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in pseudo_words
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows with null, empty, blank, duplicate, unusual or long values."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "one"),
        (904, "😀 İß ΟΔΟΣ é\x00\x1c <|endoftext|> it's"),
        (905, prose(905)),
        (905, prose(905)),
        (906, prose(906)),
        (906, prose(907)),
        (None, prose(908)),
        (None, None),
        (-7, prose(909)),
        (2**62, prose(910, words=170_000)),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from tuples, padding missing trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return frame(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def frame(spark, rows, schema):
    batch = tasks.to_batch(rows, tasks.arrow_schema(schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]))


def with_clashing_columns(table):
    return table.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def read_sample_rows(sample_dir, table, *columns):
    arrow_table = pq.read_table(tables.path(sample_dir, table), columns=list(columns))
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def to_multiset(table, *columns):
    """Collect the selected columns as a multiset of rows, with lists and structs as tuples."""
    return Counter(map(_to_hashable, table.select(*columns or ["*"]).collect()))


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
