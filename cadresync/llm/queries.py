"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from cadresync.llm.decontamination import find_contamination
from cadresync.llm.extraction import extract_main_text
from cadresync.llm.jaccard import find_near_duplicate_groups
from cadresync.llm.language_model import fit_language_model, score_texts
from cadresync.llm.lines import drop_repeated_lines
from cadresync.llm.mixing import mix_sources, compute_source_rates
from cadresync.llm.neighbours import find_nearest_neighbours
from cadresync.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from cadresync.llm.secrets import RULE_KINDS, find_secrets, learn_formats
from cadresync.llm.shards import write_training_shards
from cadresync.llm.subwords import Vocabulary
from cadresync.llm.tables import lean_scratch
from cadresync.llm.unigrams import compute_unigram_scores
from cadresync.operators.joins import lookup_join
from cadresync.workspace import materialize, new_output_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the independent DuckDB SQL reference implementation of the query `name`."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text("utf-8")


def doc_fold() -> Column:
    """Hash `doc_id` into one of five folds. Null ids map to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % 5


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts and digest, plus all rule and learned-format secret spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(docs, learn_formats(docs), with_names=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(serialize_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_source_rates(docs))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, with fold 0 held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(doc_fold() != 0)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", (doc_fold() == 0).alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards to the shared directory and return the shard index."""
    docs = read_table(spark, data_dir, "documents")
    return write_training_shards(
        docs, Vocabulary.load(spark), new_output_path(spark, "training-shards")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0")
    ).withColumnRenamed("distance", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and attention models, holding out fold 1.

    Both models score the lowercased words plus the end-of-text token, so their scores are comparable.
    """
    join_keys = ["doc_id", "digest"]
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        (doc_fold() == 1).alias("held_out"),
        "text",
    )
    baseline = compute_unigram_scores(docs, docs.filter("NOT held_out"))
    vocabulary = Vocabulary.load(spark)
    with lean_scratch(spark) as scratch:
        tokenized_docs = scratch.keep(
            docs.withColumn(
                "token_ids", vocabulary.token_ids(spark, words_only=True)
            ).drop("text")
        )
        scored_docs = score_texts(
            tokenized_docs,
            fit_language_model(tokenized_docs.filter("NOT held_out"), vocabulary),
        )
        subword_count = (
            (octet_length("token_ids") / vocabulary.dtype.itemsize)
            .cast("long")
            .alias("n_subwords")
        )
        scores = materialize(
            scored_docs.select(*join_keys, "score", subword_count).dropDuplicates(
                join_keys
            )
        )
    return lookup_join(baseline, scores, join_keys, nulls_match=join_keys).drop(
        "digest"
    )
