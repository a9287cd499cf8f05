from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import packing
from feedlens.llm.byte_bpe import ByteBpe
from feedlens.llm.queries import PACKING_TOKENIZER
from feedlens.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, table

LAYOUT = packing.BatchLayout()
ROWS = [(i, generate_text(i, i * 7 % 400)) for i in range(150)] + EDGE_CASE_ROWS
TEXT_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "'s",
    "'LL",
    "word",
    "42",
    "<|endoftext|>",
    "<|end",
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return ByteBpe(read_vocabulary(path).decode())


@hypothesis_settings
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=20).map(
        "".join
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, encode, text):
    assert encoder.ranks and encoder.encode(text).tolist() == encode(text)


def test_encodes_very_long_whitespace_run(encoder, encode):
    text = "\n" * 1_100_000 + "end"
    assert encoder.encode(text).tolist() == encode(text)


@hypothesis_settings
@given(st.lists(st.integers(1, 300) | st.integers(1, 3000) | st.just(600), max_size=40))
def test_windows_cover_every_token_once_with_bounded_padding(lengths):
    packed_tokens = defaultdict(int)
    num_underfilled = 0
    tiers = packing.pack_windows(lengths, LAYOUT)
    for context_length, windows in tiers.items():
        for window in windows:
            padding = context_length - sum(piece.length for piece in window)
            assert padding == 0 or (padding > 0 and context_length == 1024)
            num_underfilled += padding > LAYOUT.slack
    pieces = [
        piece for windows in tiers.values() for window in windows for piece in window
    ]
    for length, doc_index, start in sorted(pieces, key=lambda piece: piece.start):
        assert packed_tokens[doc_index] == start and length > 0
        packed_tokens[doc_index] += length
    assert packed_tokens == dict(enumerate(lengths)) and num_underfilled <= 1


def test_short_documents_fill_long_windows_before_their_own_tier():
    tiers = packing.pack_windows([900, 124, 400, 112, 200, 56], LAYOUT)
    actual = {
        size: [[piece.length for piece in window] for window in tiers[size]]
        for size in tiers
    }
    assert actual == {1024: [[900, 124]], 512: [[400, 112]], 256: [[200, 56]]}


def test_each_step_balances_attention_cost_across_devices():
    lengths = np.random.default_rng(0).integers(1, 257, 4000).tolist()
    windows = packing.pack_windows(lengths, LAYOUT)[256]
    for step in list(packing.balance_steps(windows, 256, LAYOUT))[:-1]:
        device_costs = Counter()
        for device, window in step:
            device_costs[device] += packing.attention_cost(window)
        assert len(step) == 32 and len(device_costs) == 8
        assert max(device_costs.values()) < 1.15 * min(device_costs.values())


def test_pieces_and_sequences_round_trip_every_document(spark, path, encode):
    pieces_df = packing.pack_documents(table(spark, ROWS), path, shard_bytes=50_000)
    documents = defaultdict(list)
    sequences = defaultdict(list)
    pieces = pieces_df.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = documents[piece.doc_id, piece.copy, piece.doc_tokens]
        assert (piece.start, piece.length) == (len(token_ids), len(piece.ids) / 4)
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(len(ids) == key[2] for key, ids in documents.items())
    expected = Counter((doc_id, *encode(text or ""), 0) for doc_id, text in ROWS)
    assert Counter((key[0], *ids) for key, ids in documents.items()) == expected

    for row in packing.assemble_sequences(pieces_df, pad_id=7).collect():
        padded_ids = sequences.pop(row.sequence_id) + [7] * (
            row.context - sum(row.lengths)
        )
        assert np.frombuffer(row.ids, "<u4").tolist() == padded_ids
    assert not sequences
    reordered_df = packing.pack_documents(
        table(spark, ROWS[::-1]), path, shard_bytes=50_000
    )
    assert collect_multiset(reordered_df) == Counter(map(tuple, pieces))


def test_handles_empty_table_and_rejects_invalid_tiers(spark, path):
    assert packing.pack_documents(table(spark, []), path).collect() == []
    with pytest.raises(ValueError):
        packing.BatchLayout(tiers=(300, 1024))
