"""Round-trip tests for the range coder and the token store."""

import os
import struct
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crowdgauge import SettingsError
from crowdgauge.llm import tokenizing
from crowdgauge.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from crowdgauge.llm.token_files import read_tokens, write_tokens
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    return [
        tokenizing.BatchEncoder(tokenizer_json, by_word) for by_word in (True, False)
    ]


@settings(max_examples=25, deadline=None)
@given(
    st.integers(1, 3_000),
    st.sampled_from([1, 2, 300, MAX_ALPHABET]),
    st.integers(0, 99),
)
def test_token_ids_round_trip(count, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    ids = np.resize(rng.integers(0, alphabet_size, rng.integers(1, count + 1)), count)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(1), 200_000
    transitions = rng.permutation(4_096)
    order_1, order_2 = [0], [0, 1]
    pair_transitions = rng.integers(0, 64, (64, 64))
    for is_noise, noise_id in zip(
        rng.random(count) < 0.03, rng.integers(0, 4_096, count)
    ):
        order_1.append(noise_id if is_noise else transitions[order_1[-1]])
        order_2.append(
            noise_id % 64 if is_noise else pair_transitions[order_2[-2], order_2[-1]]
        )
    order_0 = rng.choice(rng.permutation(50_000)[:16], count)
    for ids, max_bits_per_token in (
        (order_0, 4.5),
        (np.array(order_1), 1.5),
        (np.array(order_2), 1.5),
    ):
        block = encode_block(ids)
        assert 8 * len(block) / count < max_bits_per_token
        assert np.array_equal(decode_block(block), ids)


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(2_000) ** 2 % 977)
    # Simulate corruption: a bit flip, with and without a recomputed byte checksum, and truncation.
    bit_flipped = block[:-90] + bytes([block[-90] ^ 1]) + block[-89:]
    flipped_with_valid_crc = bit_flipped[:-4] + struct.pack(
        "<I", zlib.crc32(bit_flipped[:-4])
    )
    for corrupt_block in (
        bit_flipped,
        flipped_with_valid_crc,
        block[:-2],
        block[:10],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [" ", "\n", "\x1c", "\x85", "́", "'s", "Σ", "İ", "<|endoftext|>"]
            )
            | st.text("aB'.,!<|>", max_size=4)
            | st.text(max_size=4)
        ).map("".join),
        min_size=1,
    )
)
@example(texts=["İ< \u0958. Word, word <|ENDOFTEXT|>"])
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_MEMORY_BYTES", 2_000)
        per_word_result, full_text_result = (
            encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
        )
    assert all(map(np.array_equal, per_word_result, full_text_result))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_store_round_trips_all_rows_in_order(spark, scattered, tmp_path, name):
    rng = Random(2)
    rows = [(n * 7 - 50, random_text(rng, rng.randrange(60))) for n in range(80)]
    rows += [(1_000, None), (1_001, ""), (1_002, "again"), (1_002, "again")]
    rows += [(2**40, random_text(rng, 4_000)), (None, "no id")]
    docs = with_clashing_columns(documents(rng.sample(rows, len(rows))))
    by_word = name.startswith("word")
    write_tokens(
        docs, str(tmp_path), get_tokenizer_path(name), 2, by_word, block_ids=3_000
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, start, len(ids), checksum, ids))
        start += len(ids)
    assert (
        sorted(
            collect_sorted_rows(read_tokens(spark, str(tmp_path))),
            key=lambda row: row[1],
        )
        == expected
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(documents([]), str(tmp_path), get_tokenizer_path(), 2)
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tmp_path):
    with pytest.raises(SettingsError, match="white space"):
        write_tokens(
            documents([]),
            str(tmp_path),
            get_tokenizer_path("byte_bpe_50k.json"),
            2,
            True,
        )
