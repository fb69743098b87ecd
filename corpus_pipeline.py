"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Every stage except the last returns the retained documents with all input columns preserved.
Empty input produces empty output. See the operators in ``wellspark.llm`` for how other edge cases are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.documents import read_documents
from wellspark.llm.packing import assemble_sequences, pack_documents
from wellspark.llm.quality_classifier import drop_low_quality, train_quality_model
from wellspark.llm.quality_rules import filter_by_quality_rules
from wellspark.llm.repeated_text import drop_repeated_text
from wellspark.llm.simhash import drop_near_duplicates
from wellspark.sources.tables import read_table
from wellspark.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or outliers for their language.

    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are blank or classified as low quality. Without usable labels, drop only blank ones.

    The classifier is trained on the unfiltered corpus because the quality rules remove most negative examples.
    """
    model = train_quality_model(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and paragraphs, keeping the first occurrence, then drop null or blank documents."""
    return drop_repeated_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 1,024-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "tables_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    assemble_sequences(run(spark, args.tables_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
