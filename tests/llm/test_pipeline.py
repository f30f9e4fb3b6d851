"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and benchmark contamination."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cadresync.llm.shards import read_sequences
from cadresync.workspace import materialize
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import create_dataframe

CLEAN = range(100)
JUNK = range(100, 160)
COPIES = range(160, 170)
QUOTING = range(170, 175)


def write_corpus(spark, folder, texts: list[str | None], question: str) -> str:
    rows = [
        (doc_id, text, "hot" if doc_id % 4 else None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_dataframe(
        spark, rows + rows[:3], "doc_id long, text string, source string"
    )
    tables = {
        "documents": with_conflicting_columns(docs_df, "copy"),
        "labels": create_dataframe(
            spark,
            [(doc_id, int(doc_id not in JUNK)) for doc_id in range(len(texts))],
            "doc_id long, quality int",
        ),
        "benchmark": create_dataframe(
            spark, [(1, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(13)
    question = random_words(rng, 15)
    clean = [random_words(rng, rng.randint(80, 120)) for _ in CLEAN]
    low_quality = [
        [f"{word}###" for word in random_words(rng, doc_id % 30)] for doc_id in JUNK
    ]
    duplicates = [
        clean[doc_id % 3] + random_words(rng, doc_id % 2) for doc_id in COPIES
    ]
    contaminated = [
        random_words(rng, 40) + question + random_words(rng, 40) for _ in QUOTING
    ]
    texts = [
        " ".join(words) or None
        for words in clean + low_quality + duplicates + contaminated
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), texts, " ".join(question)
    )


def test_stages_retain_expected_documents_and_shards_match_mixture(
    spark, vocabulary, corpus_dir, tmp_path
):
    docs_df = raw_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == raw_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [
        sorted([0, 1, 2, *CLEAN, *COPIES, *QUOTING]),
        [*CLEAN, *QUOTING],
        [*CLEAN],
    ]
    assert set(ids_by_stage[3]) < set(CLEAN) and len(ids_by_stage[3]) == pytest.approx(
        len(CLEAN), rel=0.3
    )

    index = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
        .orderBy("sequence")
        .collect()
    )
    sequences = list(read_sequences(str(tmp_path)))
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in index]
    )
    assert Counter(vocabulary.decode(token_stream)) == Counter(
        row.text for row in docs_df.collect()
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], "")).isEmpty()
