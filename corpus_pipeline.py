"""Pipeline that converts raw documents into token shards in training order.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last return documents; the last writes the shards and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadresync.llm.decontamination import drop_contaminated
from cadresync.llm.jaccard import drop_near_duplicates
from cadresync.llm.mixing import mix_sources, compute_source_rates
from cadresync.llm.quality import drop_low_quality, fit_quality_model
from cadresync.llm.queries import doc_fold, read_table
from cadresync.llm.shards import write_training_shards
from cadresync.llm.subwords import Vocabulary
from cadresync.workspace import ScratchSpace, new_output_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Fold 0 labels are held out for evaluation."""
    return drop_low_quality(
        docs,
        fit_quality_model(
            docs, read_table(spark, sf_dir, "labels").filter(doc_fold() != 0)
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    input_df = docs.selectExpr("doc_id", "text", "source", "struct(*) AS document")
    return mix_sources(input_df, compute_source_rates(docs)).select("document.*")


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token ids into `folder`, by default a new one under `spark.checkpoint.dir`."""
    return write_training_shards(
        docs,
        Vocabulary.load(spark),
        folder or new_output_path(spark, "training-shards"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the index of the shards written to `folder`.

    Each stage's output is materialized as Parquet before the next stage reads it.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, folder)
