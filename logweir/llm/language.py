"""Language identification: a text is in the language whose byte model compresses it best.

Training counts byte grams over every labelled text, combining them in each task before the shuffle,
and freezes all the counts. A byte's cost depends on its gram alone, so the commonest grams are coded
once and their costs broadcast. Texts add those up where they are read, and only their rare grams
travel to the stored context trees. No count is dropped, so code lengths are exact at every size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm import ppm, tasks
from logweir.llm.columns import temp_column_name, to_utf8_bytes
from logweir.llm.context_forest import ContextForest
from logweir.scratch import materialize, snapshot_and_clean_up

UNDETERMINED = "und"

# A task hands its counts to the shuffle once it holds this many.
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class MemoryLimits:
    """The most costs that are broadcast, one per gram and language, and the size of a task.

    These decide where a gram is coded, never what it costs.
    """

    broadcast_costs: int = 2_000_000
    rows_per_task: int = 250_000


@dataclass(frozen=True)
class CostTable:
    """Sorted grams, and a row of their ``bits`` for each language, with a 0 at its end."""

    order: int
    grams: np.ndarray
    bits: np.ndarray

    def add_up(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[int]]]:
        """What each text's listed grams cost in each language, and its other grams."""
        bits = np.zeros((len(texts), len(self.bits)))
        rare = [[] for _ in texts]
        for rows, starts, grams in _gram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(grams))
            distinct = encoded.dictionary.to_numpy()
            which = encoded.indices.to_numpy().astype(np.intp)
            # Sorted keys are looked up several times faster.
            ascending = np.argsort(distinct)
            entry = np.empty(len(distinct), np.intp)
            entry[ascending] = ppm.find_indices(self.grams, distinct[ascending])
            for column, costs in enumerate(self.bits):
                np.add.at(
                    bits[:, column], rows, np.add.reduceat(costs[entry][which], starts)
                )
            unlisted = np.flatnonzero((entry < 0)[which])
            stretches = np.split(grams[unlisted], np.searchsorted(unlisted, starts[1:]))
            for row, stretch in zip(rows, stretches):
                rare[row] += stretch.tolist()
        return zip(bits, rare)


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all languages, and what the commonest grams cost in them."""

    forest: ContextForest
    common: CostTable


def train(
    docs: DataFrame, order: int = 4, memory: MemoryLimits = MemoryLimits()
) -> LanguageModel:
    """Learn from the whole ``text`` of every row that has a ``lang``.

    ``order`` is the longest context, in bytes. Null and empty texts teach nothing; repeated rows
    count each time. The model lasts as long as the application.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be between 0 and {ppm.MAX_ORDER}")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        to_utf8_bytes(), F.col("lang").cast("string")
    )
    columns = "lang string, gram long, n long"
    counted = tasks.map_batches(labelled, partial(_count_grams, order), columns)
    forest = ContextForest(counted, order, memory.rows_per_task)
    return LanguageModel(forest, _build_cost_table(forest, memory.broadcast_costs))


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``code_bits`` to every row, from its whole ``text`` alone.

    ``code_bits`` is the shortest code length and ``score`` that language's probability, with all
    languages equally likely beforehand. Ties go to the first name. A text that is null or has no
    letter, and any text if the model is empty, gets ``und``, 0 and null. Columns with these three
    names are replaced.
    """
    key = temp_column_name("key")
    verdict = temp_column_name("verdict")
    verdicts = snapshot_and_clean_up(
        _predict_languages, docs.filter(F.col("text").rlike(r"\p{L}")), model
    ).frame
    return (
        docs.withColumn(key, _text_digest())
        .join(verdicts.toDF(key, verdict), key, "left")
        .withColumns(
            {
                "lang_pred": F.coalesce(F.col(verdict)["lang"], F.lit(UNDETERMINED)),
                "score": F.coalesce(F.col(verdict)["score"], F.lit(0.0)),
                "code_bits": F.col(verdict)["shortest"],
            }
        )
        .drop(key, verdict)
    )


def code_lengths(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The SHA-256 ``digest`` of each distinct ``text``, and its ``bits`` in each language."""
    shared = docs.sparkSession.sparkContext.broadcast(model.common)
    columns = "bits array<double>, rare array<long>"
    texts = materialize(
        tasks.add_text_columns(
            docs.select("text"), lambda own: shared.value.add_up(own), columns
        )
        .select(_text_digest().alias("digest"), "bits", "rare")
        .dropDuplicates(["digest"])
        .withColumn("owner", F.monotonically_increasing_id())
        .withColumn("has_rare", F.size("rare") > 0)
    )
    of_rare = model.forest.code_lengths(
        texts.select("owner", F.explode("rare").alias("gram"))
    )
    sums = [
        F.sum(F.col("bits")[column]) for column in range(len(model.forest.languages))
    ]
    extras = of_rare.groupBy("owner").agg(
        F.array(*sums).cast("array<double>").alias("extra")
    )
    whole = F.zip_with("bits", "extra", lambda own, extra: own + extra)
    completed = (
        texts.filter("has_rare")
        .join(extras, "owner")
        .select("digest", whole.alias("bits"))
    )
    return texts.filter("NOT has_rare").select("digest", "bits").unionByName(completed)


def _text_digest() -> Column:
    return F.unhex(F.sha2(to_utf8_bytes(), 256))


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    shortest = F.col("shortest")
    names = F.array(*map(F.lit, model.forest.languages)).cast("array<string>")
    lang = F.get(names, F.array_position("bits", shortest).cast("int") - 1)
    odds = F.aggregate(
        "bits", F.lit(0.0), lambda so_far, own: so_far + F.pow(2, shortest - own)
    )
    verdict = F.struct(
        lang.alias("lang"), F.try_divide(F.lit(1), odds).alias("score"), shortest
    )
    lengths = code_lengths(docs, model).withColumn("shortest", F.array_min("bits"))
    return lengths.select("digest", verdict.alias("verdict"))


def _build_cost_table(forest: ContextForest, max_costs: int) -> CostTable:
    def code(limit: int) -> DataFrame:
        grams = materialize(forest.commonest(limit))
        return forest.code_lengths(grams.withColumn("owner", F.col("gram")))

    stored = snapshot_and_clean_up(code, max_costs // max(len(forest.languages), 1))
    coded = stored.frame.toArrow().sort_by("owner")
    stored.discard()
    bits = np.zeros((len(forest.languages), len(coded) + 1))
    bits[:, :-1] = (
        pc.list_flatten(coded["bits"]).to_numpy().reshape(len(coded), len(bits)).T
    )
    return CostTable(forest.order, coded["owner"].to_numpy(), bits)


def _gram_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """The texts' grams in blocks of bounded size, with the text and start of each stretch."""
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), tasks.CHUNK_BYTES):
            rows.append(row)
            starts.append(size)
            parts.append(ppm.grams(text, order, start, start + tasks.CHUNK_BYTES))
            size += len(parts[-1])
            if size >= 2 * tasks.CHUNK_BYTES:
                yield rows, starts, np.concatenate(parts)
                rows, starts, parts, size = [], [], [], 0
    if parts:
        yield rows, starts, np.concatenate(parts)


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def combined(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        summed = grouped.aggregate([("n", "sum")]).select(["lang", "gram", "n_sum"])
        return summed.rename_columns(schema.names).to_batches()

    held, size = [], 0
    for lang, texts in _group_texts_by_language(batches):
        for _, _, grams in _gram_blocks(texts, order):
            distinct, counts = np.unique(grams, return_counts=True)
            held.append(
                pa.table(
                    [pa.repeat(lang, len(counts)), distinct, counts], schema=schema
                )
            )
            size += len(counts)
            if size >= _MAX_BUFFERED_COUNTS:
                yield from combined(held)
                held, size = [], 0
    if held:
        yield from combined(held)


def _group_texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for texts, langs in tasks.chunks(*batch.sort_by("lang").columns):
            grouped = defaultdict(list)
            for text, lang in zip(texts, langs):
                grouped[lang].append(text)
            yield from grouped.items()
