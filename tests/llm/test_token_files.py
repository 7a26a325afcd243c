"""Tests for tokenization, byte- and bit-plane packing, and token file round trips."""

import os
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pegledger.llm.piece_cache import PieceCache
from pegledger.llm.planes import PlaneFormat
from pegledger.llm.queries import EOS_TOKEN_ID, TOKENIZER_NAME, document_tokens
from pegledger.llm.token_files import TokenFiles
from pegledger.llm.tokenizing import PieceEncoder, encoder_for
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, edge_case_rows, prose, table_rows

SPACES = "   \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [*SPACES, *"ab1'é.\x00漢😀", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="module")
def definition(tokenizer_file):
    return tokenizer_file.read_text()


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_piece_encoder_matches_reference_tokenizer(definition, plain_ids, texts):
    encoder = encoder_for(definition)
    ids, counts = encoder.encode([text.encode() for text in texts])
    assert isinstance(encoder, PieceEncoder)
    assert counts.tolist() == [len(plain_ids(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in plain_ids(text)]


@pytest.mark.parametrize("remembered_pieces", [1, 40, 400])
def test_cache_capacity_does_not_affect_token_ids(
    definition, plain_ids, remembered_pieces
):
    rng = Random(remembered_pieces)
    words = [*prose(rng, 600).split(), "x" * 300]
    encoder = PieceEncoder(definition, remembered_pieces)
    for _ in range(150):
        text = " ".join(rng.choices(words, k=rng.randint(0, 30)))
        assert encoder.encode([text.encode()])[0].tolist() == plain_ids(text)


def test_cache_returns_ids_only_for_cached_pieces():
    cache = PieceCache(capacity=100, highest_id=70_000)
    pieces = pa.array([b" a", b" ab", b" abc"], pa.large_binary())
    cache.add(pieces[1:], pa.array([[7], [70_000, 0]], pa.list_(pa.uint32())))
    assert cache.get(pieces).to_pylist() == [[], [7], [70_000, 0]]


def test_other_tokenizers_fall_back_to_whole_text_encoding(tokenizer_file):
    other_definition = tokenizer_file.with_name("word_bpe_49k.json").read_text()
    ids, _ = encoder_for(other_definition).encode([b"Two  Words"])
    expected = Tokenizer.from_str(other_definition).encode(
        "Two  Words", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


@pytest.mark.parametrize("bit_planes", [False, True])
@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
@pytest.mark.parametrize("count", [0, 1, 50, 123])
def test_plane_format_round_trips_any_range(bit_planes, id_bytes, count):
    layout = PlaneFormat(id_bytes, block_ids=50, bit_planes=bit_planes)
    ids = np.random.default_rng(0).integers(256**id_bytes, size=count)
    data, chunk_index = layout.pack(ids)
    for start, stop in ((0, count), (count // 2, count), (count // 3, count // 2)):
        assert (
            layout.unpack(data, chunk_index, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_unpack_reads_only_blocks_in_range():
    layout = PlaneFormat(block_ids=50)
    data, chunk_index = layout.pack(np.arange(200))
    # Deliberately zero out the first block.
    corrupted = bytes(chunk_index[2]) + data[chunk_index[2] :]
    assert layout.unpack(corrupted, chunk_index, 50, 52).tolist() == [50, 51]


def test_pack_rejects_out_of_range_token_id():
    with pytest.raises(ValueError):
        PlaneFormat(id_bytes=2).pack(np.array([65536]))


def test_sample_tokens_round_trip(spread_spark, sample_dir, plain_ids):
    texts = sorted(table_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = [np.array([*plain_ids(text), EOS_TOKEN_ID], "<u4") for _, text in texts]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (i, start, len(ids), crc32(ids))
        for (i, _), start, ids in zip(texts, starts, encoded)
    ]
    assert rows(document_tokens(spread_spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_as_contiguous_stream(
    spread_spark, tmp_path, tokenizer_file, plain_ids
):
    files = TokenFiles(spread_spark, str(tmp_path / "ids"))
    docs = documents(spread_spark, edge_case_rows())
    files.write(
        docs,
        tokenizer_file,
        7,
        PlaneFormat(block_ids=100, bit_planes=True),
        segment_ids=1,
    )
    actual = rows(files.documents(), "start", "doc_id", "ids")
    assert_same_rows(
        [row[1:] for row in actual],
        [(i, [*plain_ids(t), 7]) for i, t, _ in edge_case_rows()],
    )
    starts, doc_ids, token_lists = zip(*actual)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == list(accumulate(map(len, token_lists), initial=0))[:-1]
    stream = [token for ids in token_lists for token in ids]
    for start, stop in (
        (3, 900),
        (len(stream) - 2000, len(stream) + 5),
        (10**9, 10**9 + 1),
    ):
        assert [
            t for _, ids in rows(files.stretch(start, stop)) for t in ids
        ] == stream[start:stop]
    with pytest.raises(AnalysisException):
        files.write(docs, tokenizer_file, 7)


def test_empty_input_writes_empty_corpus(spark, tmp_path, tokenizer_file):
    files = TokenFiles(spark, str(tmp_path / "ids"))
    files.write(documents(spark, []), tokenizer_file, EOS_TOKEN_ID)
    assert rows(files.documents()) == []
