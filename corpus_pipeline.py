"""From raw documents to training batches: filter, deduplicate, redact, mix and pack.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains `documents.parquet` and `labels.parquet`. Each stage is materialized to the
shared folder, so losing an executor requires recomputing at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelmart.llm.documents import read_corpus_table
from panelmart.llm.mixing import build_damped_mixture, mix_documents
from panelmart.llm.packing import pack_batches
from panelmart.llm.pii.detection import fit_tagger, redact_personal_data
from panelmart.llm.quality.classifier import drop_low_quality, select_trusted_documents
from panelmart.llm.text_dedup import drop_near_duplicates
from panelmart.llm.tokenizer import Tokenizer
from panelmart.scratch import save_result, save_step, workspace
from panelmart.session import SMALL_ARROW_BATCHES, get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose similarity to the trusted set is far below the norm for their language."""
    return drop_low_quality(
        docs, select_trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and access tokens with placeholders."""
    # Evaluation is lazy, so the Arrow batch limit must stay set on the session until the caller writes.
    for key, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, value)
    return redact_personal_data(docs, fit_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger-than-average sources to their mixture weights and interleave all sources evenly."""
    return mix_documents(docs, build_damped_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the sequences into batches, preserving the mixing order."""
    return pack_batches(docs, Tokenizer.load(), with_tokens=True, keep_order=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training batches."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as work_dir:
        for _, stage in intermediate_stages:
            docs = save_step(stage(spark, docs, sf_dir), work_dir)
        return save_result(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_folder).write.parquet(
        arguments.output_folder
    )
