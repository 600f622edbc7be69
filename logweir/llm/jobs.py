"""Jobs that run each corpus operator on a folder of tables and return flat, comparable results.

Texts, spans and token ids are returned as digests. Call the operators directly for the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (
    additive,
    decontamination,
    derivatives,
    language,
    license_scan,
    neighbours,
    packing,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    warc,
)
from logweir.sources import tables

QUALITY_THRESHOLD = 0.5

_QUERY_SAMPLE_INTERVAL = 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table from a corpus folder."""
    return spark.read.parquet(tables.path(data_dir, table))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        vectors.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0), vectors, k=20
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the generic kinds, and all spans."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return secret_scan.scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their strictest category and the matching sentence ids."""
    return license_scan.scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes; return removal counts and a digest of the remaining text."""
    return suffix_dedup.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that preserve the source mix; return each piece's position."""
    sequences = packing.pack(read(spark, data_dir, "documents"))
    return explode_pieces_with_checksums(sequences).drop("ids")


def explode_pieces_with_checksums(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their CRC-32."""
    metadata_cols = ["doc_tokens", "sequence_id", "offset", "source"]
    crc = F.crc32("ids").alias("ids_crc32")
    return packing.pieces(sequences).select(
        "doc_id", "start", "length", crc, *metadata_cols, "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(0, of=5)
    model = language.train(docs.filter(~held_out))
    return language.detect_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.group(read(spark, data_dir, "documents")).withColumn(
        "fingerprint", hex_fingerprint
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> additive.AdditiveModel:
    """Train the quality model on the corpus labels, holding out one of three folds."""
    labels = read(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return quality.train(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def archive_derivatives(records: DataFrame, folder: str) -> DataFrame:
    """Write the derivatives of WARC records to a new folder and read them back as a table.

    Metadata and plain text go to the partitions ``kind=metadata`` and ``kind=conversion``.
    """
    derivatives.write(records, folder)
    written_df = warc.read(records.sparkSession, folder).withColumn(
        "head", warc.head(F.col("record"))
    )
    fields = {
        "record_id": "WARC-Record-ID",
        "kind": "WARC-Type",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "source_payload_digest": "WARC-Refers-To-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    return written_df.select(
        *[
            warc.extract_field(F.col("head"), name).alias(column)
            for column, name in fields.items()
        ],
        warc.block(F.col("record")).cast("string").alias("content"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark items, and a digest of the item ids."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contamination(
        docs, read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
