"""Tests for token shards: sequence permutation and lossless write/read round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cadresync.llm.shards import permute, read_sequences, write_training_shards
from tests.llm.support import make_documents, random_words, with_conflicting_columns
from tests.support import create_dataframe

SMALL_SHARD_OPTIONS = {"sequence_length": 32, "shard_sequences": 100}


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(9)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randint(0, 40))))
        for doc_id in range(80)
    ]
    return [
        *rows,
        *[rows[3]] * 5,
        (None, None),
        (7, "<|endoftext|> 😀\n\0"),
        (99, " ".join(random_words(rng, 3000))),
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective(count):
    assert sorted(permute(np.arange(count), count, key=-3)) == list(range(count))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [indices, *(permute(indices, len(indices), key) for key in range(3))]
    assert np.abs(np.corrcoef(permutations) - np.eye(4)).max() < 0.05
    assert (permute(indices[5000:], len(indices), 0) == permutations[1][5000:]).all()


def test_shards_match_index_and_round_trip_all_documents(spark, vocabulary, tmp_path):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string"), "slot"
    )
    output_dir = tmp_path / "with space"
    index = sorted(
        write_training_shards(
            docs_df, vocabulary, str(output_dir), key=5, waves=3, **SMALL_SHARD_OPTIONS
        ).collect()
    )
    sequences = list(read_sequences(str(output_dir)))
    assert [row.slot for row in index] == list(range(len(sequences))) and index[
        -1
    ].shard >= 4
    assert permute(
        np.array([row.sequence for row in index]), len(index), 5
    ).tolist() == list(range(len(index)))
    for row in index:
        stored_bytes = (output_dir / f"shard-{row.shard:08d}.bin").read_bytes()[
            row.byte_offset :
        ][:64]
        assert (
            stored_bytes == sequences[row.slot].tobytes()
            and zlib.crc32(stored_bytes) == row.crc32
        )

    ordered_index = sorted(index, key=lambda row: row.sequence)
    assert {row.n_tokens for row in ordered_index[:-1]} == {32}
    unpadded = [sequences[row.slot][: row.n_tokens] for row in ordered_index]
    doc_ids = [
        doc_id
        for row, token_ids in zip(ordered_index, unpadded)
        for doc_id in row.doc_ids[: (token_ids == vocabulary.end_id).sum()]
    ]
    decoded = vocabulary.decode(np.concatenate(unpadded))
    assert Counter(zip(doc_ids, decoded, strict=True)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert np.ptp(np.flatnonzero(np.array(doc_ids) == 3)) > 5
    for slot in (1, 100, 250, len(index), len(index) + 1):
        assert np.array_equal(
            list(read_sequences(str(output_dir), slot)), sequences[slot:]
        )


def test_shard_files_are_independent_of_partitioning_and_wave_count(
    spark, vocabulary, tmp_path
):
    def write_and_read_shards(
        name: str, rows: list[tuple], n_partitions: int
    ) -> list[bytes]:
        docs_df = create_dataframe(spark, rows, "doc_id long, text string").repartition(
            n_partitions
        )
        write_training_shards(
            docs_df,
            vocabulary,
            str(tmp_path / name),
            waves=n_partitions,
            **SMALL_SHARD_OPTIONS,
        )
        return [file.read_bytes() for file in sorted((tmp_path / name).glob("*.bin"))]

    assert write_and_read_shards(
        "one", make_edge_case_rows(), 1
    ) == write_and_read_shards("three", make_edge_case_rows()[::-1], 3)


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, vocabulary, tmp_path
):
    assert write_training_shards(
        make_documents(spark, []), vocabulary, str(tmp_path)
    ).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write_training_shards(
            make_documents(spark, ["text"]), vocabulary, str(tmp_path)
        )
