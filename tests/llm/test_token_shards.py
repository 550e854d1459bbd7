"""Round-trip tests for token shards."""

import os
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.token_shards import read_layout, read_sequences, write_token_shards
from tillroll.llm.vocabularies import load_tokenizer

ROWS = [(n, random_text(n, 3 * n)) for n in range(60)] + [
    (60, "a <|endoftext|> </s> b")
]


def decode_shards(shard_dir: Path, index, tokenizer_path: str) -> list[str]:
    """Reconstruct the original texts by reversing the shuffle, packing and tokenization."""
    layout = read_layout(shard_dir)
    sequences = list(read_sequences(shard_dir))
    slots = [slot for _, slot in sorted(collect_rows(index.select("sequence", "slot")))]
    token_stream = np.concatenate([sequences[slot] for slot in slots])[
        : layout.token_count
    ]
    tokens_per_doc = np.split(
        token_stream, np.flatnonzero(token_stream == layout.end_id) + 1
    )[:-1]
    decode = load_tokenizer(tokenizer_path).decode
    return [decode(tokens[:-1].tolist()) for tokens in tokens_per_doc]


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_all_texts_round_trip(spark, tmp_path, name):
    rows = ROWS + EDGE_CASE_ROWS
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], name))
    docs = with_conflicting_columns(documents(spark, rows))
    index = write_token_shards(
        docs, str(tmp_path), tokenizer_path, sequence_length=128, shard_sequences=100
    )
    assert decode_shards(tmp_path, index, tokenizer_path) == [
        text or "" for _, text in rows
    ]


def test_index_matches_shuffled_fixed_stride_shards(spark, tmp_path):
    tokenizer_path = queries.default_tokenizer_path()
    index = write_token_shards(
        documents(spark, ROWS), str(tmp_path), tokenizer_path, 64, 50
    )
    index, layout = sorted(index.collect()), read_layout(tmp_path)
    shards = [path.read_bytes() for path in sorted(tmp_path.glob("*.bin"))]
    assert {len(shard) for shard in shards[:-1]} == {50 * 64 * 2}
    sequence_ids = [row.sequence for row in index]
    assert (
        [row.slot for row in index]
        == sorted(sequence_ids)
        == list(range(layout.sequence_count))
    )
    assert abs(np.corrcoef(sequence_ids, sorted(sequence_ids))[0, 1]) < 0.2
    encode = load_tokenizer(tokenizer_path).encode
    token_doc_ids = [
        doc_id for doc_id, text in ROWS for _ in range(len(encode(text)) + 1)
    ]
    for row in index:
        assert (
            zlib.crc32(shards[row.shard][row.byte_offset :][: layout.stride])
            == row.crc32
        )
        sequence_doc_ids = token_doc_ids[64 * row.sequence :][:64]
        assert (row.n_tokens, row.doc_ids) == (
            len(sequence_doc_ids),
            [doc_id for doc_id, _ in groupby(sequence_doc_ids)],
        )
    all_sequences = [sequence.tolist() for sequence in read_sequences(tmp_path)]
    for slot in (1, 50, 77, len(all_sequences)):
        assert [
            sequence.tolist() for sequence in read_sequences(tmp_path, slot)
        ] == all_sequences[slot:]


def test_shard_bytes_depend_on_seed_but_not_partitioning(spark, tmp_path):
    def write_and_read_back(dir_name: str, num_partitions: int, seed: int) -> bytes:
        docs = documents(spark, ROWS).repartitionByRange(num_partitions, "doc_id")
        shard_dir = str(tmp_path / dir_name)
        tokenizer_path = queries.default_tokenizer_path()
        write_token_shards(
            docs.sortWithinPartitions("doc_id"), shard_dir, tokenizer_path, 64, 50, seed
        )
        return b"".join(read_sequences(shard_dir))

    assert (
        write_and_read_back("a", 1, 0)
        == write_and_read_back("b", 5, 0)
        != write_and_read_back("c", 1, 1)
    )
    with pytest.raises(FileExistsError):
        write_and_read_back("a", 1, 0)


def test_empty_input_writes_manifest_without_shards(spark, tmp_path):
    index = write_token_shards(
        documents(spark, []), str(tmp_path), queries.default_tokenizer_path()
    )
    assert collect_rows(index) == list(read_sequences(tmp_path)) == []


def test_query_writes_all_sample_documents(spark, tmp_path):
    index = queries.training_sequences(spark, sample_data_dir("sf0.001"), str(tmp_path))
    expected = [text for (text,) in sample_rows("sf0.001", "text")]
    assert decode_shards(tmp_path, index, queries.default_tokenizer_path()) == expected
