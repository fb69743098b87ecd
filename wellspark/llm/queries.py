"""Predefined jobs that take ``(spark, data_dir)`` and run the operators on ``documents.parquet`` and ``labels.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import licences, packing, quality_classifier, quality_rules, sharding
from wellspark.llm.columns import text_or_empty
from wellspark.llm.documents import read_documents
from wellspark.llm.repeated_text import remove_repeated_text
from wellspark.llm.sentence_pieces import encode_documents
from wellspark.llm.simhash import find_near_duplicate_groups
from wellspark.sources.tables import read_table

NUM_SHARDS = 8


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *columns)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode losslessly to its text."""
    encoded = encode_documents(_load_documents(spark, data_dir))
    return encoded.select(
        "doc_id", F.array_size("token_ids").alias("n_tokens"), "token_ids", "lossless"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, assignment among eight equal shards, and shard after scaling to nine."""
    doc_stats = _load_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key("doc_id", [1] * (NUM_SHARDS + 1))
    return sharding.assign_shards(doc_stats, [1] * NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    docs = _load_documents(spark, data_dir)
    pieces = (
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, docs.count())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality rule results and distances from its language reference."""
    evaluated = quality_rules.with_quality_verdicts(
        _load_documents(spark, data_dir, "lang")
    )
    return evaluated.select(
        "doc_id",
        *quality_rules.BASE_COUNTS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and licence notices."""
    docs = _load_documents(spark, data_dir)
    docs_with_licences = licences.with_licences(
        docs, licences.train_licence_model(docs)
    )
    return docs_with_licences.select("doc_id", "licence", "licences", "notices")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities, and its ``kept`` flag."""
    docs = _load_documents(spark, data_dir, "lang", "source")
    model = quality_classifier.train_quality_model(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality_classifier.with_quality_scores(docs, model).drop(
        *quality_classifier.INPUT_COLUMNS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines and paragraphs removed, and the offsets of the removed spans."""
    return remove_repeated_text(_load_documents(spark, data_dir))
