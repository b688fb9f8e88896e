"""Tests for token encoding, counting and packing, using reference tokenizer libraries and round trips."""

import hashlib
import zlib
from itertools import accumulate, chain
from pathlib import Path
from threading import Event

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from matinee.llm import queries
from matinee.llm.bpe import SPLIT_PATTERN, WORD_SEPARATORS, BytePairCodec, read_ranks
from matinee.llm.kernels import bpe, simple8b, texts, token_files, unigram, workers
from matinee.llm.tables import tokenizer_file
from matinee.llm.token_counts import count_tokens, token_totals
from matinee.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    create_df_with_extra_columns,
    in_order,
    build_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r.,'sSaé1漢\u00a0\u2003\u0085\u1680\u3000\x1c",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(queries.MERGE_RANKS))


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_bpe_matches_tiktoken_and_round_trips_on_edge_cases(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    encode = build_tiktoken_encoder(ranks)
    result_df = codec.decode(
        codec.encode(create_df_with_extra_columns(spark, build_edge_case_rows()))
    ).select("doc_id", "ids", "decoded")
    assert collect_sorted_rows(result_df) == in_order(
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in build_edge_case_rows()
    )
    assert codec.decode(codec.encode(create_df_with_extra_columns(spark, []))).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"\xc3"]], [1, None], [1, -1], [2**31 - 1]]
    decoded_df = BytePairCodec(spark, ranks).decode(
        create_df(spark, list(enumerate(id_lists)), "key int, ids array<int>")
    )
    assert [row[2] for row in collect_sorted_rows(decoded_df)] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
    ]


def test_chunking_preserves_token_ids(ranks):
    tokenizer_json = Path(tokenizer_file(queries.STREAM_TOKENIZER)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tiktoken_encoder = build_tiktoken_encoder(ranks)
    bpe_encoder = bpe.encoder(ranks, SPLIT_PATTERN, WORD_SEPARATORS)
    text_encoder = token_files.make_text_encoder(
        tokenizer_json, WORD_SEPARATORS, match_special=True
    )

    @hypothesis_settings
    @given(edge_case_texts)
    def check(samples):
        batch = pa.array(["sliced off", *samples], pa.string())[1:]
        assert bpe_encoder(batch).to_pylist() == list(map(tiktoken_encoder, samples))
        assert text_encoder(batch).to_pylist() == [
            tokenizer.encode(text).ids for text in samples
        ]

    check()


@hypothesis_settings
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", min_size=1), max_size=5),
)
def test_bpe_merges_leftmost_lowest_rank_first_for_any_ranking(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *map(str.encode, tokens)]
        )
    }
    actual = bpe.encoder(ranks, ".+", b"")(pa.array(pieces, pa.string()))
    assert actual.to_pylist() == list(map(build_tiktoken_encoder(ranks, ".+"), pieces))


def test_bpe_encodes_very_long_pre_token(ranks):
    text = generate_text(0, 40_000).replace(" ", "").replace(".", "")
    assert bpe.encoder(ranks, SPLIT_PATTERN, WORD_SEPARATORS)(
        pa.array([text])
    ).to_pylist() == [build_tiktoken_encoder(ranks)(text)]


def test_memoized_mapper_returns_correct_values_with_bounded_cache(monkeypatch):
    monkeypatch.setattr(texts, "MEMO_BYTES", 2_000)
    mapper = texts.MemoizedMapper(lambda keys: keys.cast(pa.int64()))
    for start in range(0, 2_000, 20):
        numbers = [-1, *range(start, start + 30)]
        assert mapper(pa.array(map(str, numbers))).to_pylist() == numbers
    assert len(mapper.keys) < 200


def test_read_ahead_prefetches_for_stalled_consumer_and_propagates_errors(monkeypatch):
    def generate_batches():
        yield 1
        prefetched.set()
        yield 2
        raise OSError("cut off")

    monkeypatch.setattr(workers, "STALL_SECONDS", 0.01)
    prefetched = Event()
    batches = workers.read_ahead(generate_batches())
    assert next(batches) == 1 and prefetched.wait(30) and next(batches) == 2
    with pytest.raises(OSError, match="cut off"):
        next(batches)


def test_round_trip_digests(spark, small_dir, ranks):
    def compute_digests(text):
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    encode = build_tiktoken_encoder(ranks)
    expected = in_order(
        (doc_id, *compute_digests(text)) for doc_id, text in read_table_rows(small_dir)
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_dir)) == expected


@hypothesis_settings
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("ab é\n漢", max_size=16), max_size=4),
    st.booleans(),
)
def test_chunk_counts_match_unigram_tokenizer_on_ties_and_unknown_tokens(
    scores, samples, byte_fallback
):
    reserved = [
        (piece, 0.0) for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = models.Unigram(
        [*reserved, *scores.items()], unk_id=0, byte_fallback=byte_fallback
    )
    actual = unigram.make_chunk_counter(scores, byte_fallback)(
        pa.array(samples, pa.string())
    )
    assert actual.to_pylist() == [len(model.tokenize(text)) for text in samples]


def test_document_token_counts_match_unigram_tokenizer(spark, small_dir):
    path = tokenizer_file(queries.SCORED_PIECES)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(processor.vocab_size())
        if not processor.is_control(n)
    ]
    model = models.Unigram(pieces, unk_id=0, byte_fallback=True)
    # Only the tokenizers library treats a literal "<0xNN>" in the text as a byte token.
    rows = [
        (doc_id, text and text.replace("<0x", "<"))
        for doc_id, text in build_edge_case_rows() + read_table_rows(small_dir)
    ]
    expected = in_order(
        (doc_id, len(model.tokenize(processor.normalize(text or ""))))
        for doc_id, text in rows
    )
    counts_df = count_tokens(create_df_with_extra_columns(spark, rows), path)
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == expected
    counts = [count for _, count in expected]
    assert collect_sorted_rows(token_totals(counts_df, "label")) == [
        ("label", len(rows), sum(counts), max(counts))
    ]
    assert count_tokens(create_df_with_extra_columns(spark, []), path).isEmpty()


boundary_integers = st.integers(0, 64).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2, 2**bits // 3])
)


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.tuples(boundary_integers, st.sampled_from([1, 1, 1, 2, 7, 70])),
            max_size=20,
        ),
        max_size=5,
    )
)
def test_simple8b_blocks_decode_independently(blocks):
    blocks = [
        [value for value, run_length in block for _ in range(run_length)]
        for block in blocks
    ]
    bounds = np.array([0, *accumulate(map(len, blocks))])
    words, offsets = simple8b.pack(np.array(list(chain(*blocks)), np.uint64), bounds)
    assert [
        simple8b.unpack(words[start:end])[0].tolist()
        for start, end in zip(offsets, offsets[1:])
    ] == blocks
    assert offsets[-1] == len(words)


@pytest.mark.parametrize(
    "values, words",
    [
        ([1, 0] * 30, [0xF555555555555555]),
        ([0x12345, 1, 2, 3], [0x4000020000112345, 0x2000000000000003]),
        ([50_256] * 500, [0x000001F40000C450]),
        ([2**63 + 5], [0x1000000000000008, 0x2000000000000005]),
    ],
)
def test_simple8b_matches_hand_computed_words(values, words):
    assert (
        simple8b.pack(np.array(values, np.uint64), np.array([0, len(values)]))[
            0
        ].tolist()
        == words
    )


@pytest.mark.parametrize(
    "name, match_special",
    [(queries.STREAM_TOKENIZER, False), ("word_bpe_49k.json", True)],
)
def test_token_files_round_trip_and_support_range_reads(
    spark, tmp_path, name, match_special
):
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = not match_special
    write_token_files(
        create_df_with_extra_columns(spark, build_edge_case_rows()),
        output_dir,
        tokenizer_file(name),
        7,
        match_special,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    encodings = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in build_edge_case_rows()
    )
    expected = in_order((doc_id, [*encoding.ids, 7]) for doc_id, encoding in encodings)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert in_order((row.doc_id, row.ids) for row in actual) == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual),
    ][:-1]

    stream = [token for row in actual for token in row.ids]
    for start, stop in ((3, 3), (1_500, 5_000), (len(stream) - 400, len(stream) + 9)):
        range_rows = collect_sorted_rows(
            read_token_files(spark, output_dir, start, stop).select("start", "ids")
        )
        assert [token for _, ids in range_rows for token in ids] == stream[start:stop]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_df_with_extra_columns(spark, []), output_dir, tokenizer_file(name), 7
        )


def test_empty_token_stream_round_trips(spark, tmp_path):
    write_token_files(
        create_df_with_extra_columns(spark, []),
        str(tmp_path),
        tokenizer_file(queries.STREAM_TOKENIZER),
        0,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not pq.read_table(
        tmp_path / "index"
    )


def test_stream_checksums(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.STREAM_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(read_table_rows(small_dir)):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.packed_token_stream(spark, small_dir)) == expected
    )
