"""Test the BPE transducer, segment cache and streaming decoder against public tokenizer libraries."""

import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.bpe import BpeCodec
from shoptrail.llm.segments import SPLIT_PATTERN, SegmentCache, tokenizer_file
from shoptrail.llm.transducer import BpeTransducer, Utf8StreamDecoder
from tests.llm import brute_force

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TRICKY_CHARACTERS = "  \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000''sltAz9²é×÷ÿŗ.@[`{漢😀"
TRICKY_TEXT = st.lists(
    st.sampled_from(TRICKY_CHARACTERS) | st.characters(), max_size=30
).map("".join)
TRICKY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5"
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def forgetful_transducer():
    return BpeTransducer(brute_force.ranks(), max_transitions=50)


@pytest.fixture(scope="module")
def codec():
    return BpeCodec(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@thorough_settings
@given(TRICKY_TEXT)
def test_transducer_matches_reference_bpe(forgetful_transducer, text):
    pieces = [
        piece.encode(errors="replace") for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    expected = [
        token
        for piece in pieces
        for token in brute_force.apply_bpe_merges(piece, brute_force.ranks())
    ]
    assert forgetful_transducer.encode(pieces) == expected


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_overlapping_merges(seed):
    rng, ranks = random.Random(seed), dict(BYTE_VOCAB)
    samples = [bytes(rng.choices(b"aaabbc", k=rng.randint(1, 60))) for _ in range(200)]
    for sample in samples[:60]:
        token_bytes = [
            list(ranks)[token] for token in brute_force.apply_bpe_merges(sample, ranks)
        ]
        merge_index = rng.randrange(len(token_bytes))
        ranks.setdefault(
            b"".join(token_bytes[merge_index : merge_index + 2]), len(ranks)
        )
    transducer = BpeTransducer(ranks)
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for sample in samples:
        assert transducer.encode([sample]) == reference.encode(sample.decode())


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCAB | {b"abc": 256}])
def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(ranks):
    with pytest.raises(ValueError, match="token"):
        BpeTransducer(ranks)


@pytest.fixture(scope="module")
def small_cache():
    return SegmentCache(
        lambda segments: map(brute_force.library_bpe().encode_ordinary, segments),
        max_bytes=500,
    )


@thorough_settings
@given(st.lists(TRICKY_TEXT, max_size=4))
def test_segment_cache_preserves_token_ids(small_cache, texts):
    texts = [text.encode(errors="replace").decode() for text in texts]
    encoded = small_cache.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [
        brute_force.library_bpe().encode_ordinary(text) for text in texts
    ]


@thorough_settings
@given(st.lists(st.lists(st.sampled_from(TRICKY_BYTES), max_size=4).map(bytes)))
def test_streaming_decode_matches_full_decode_for_any_chunking(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_streaming_decode_emits_character_on_final_byte(codec):
    ids = [brute_force.ranks()[bytes([byte])] for byte in "a😀é".encode()]
    assert list(codec.decode_stream([token] for token in ids[:-1])) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "\ufffd",
    ]


def test_decode_handles_null_and_unknown_ids(spark, codec):
    letter_id = brute_force.ranks()[b"a"]
    df = spark.createDataFrame(
        enumerate([None, [], [letter_id, None, -7, 10**6]]),
        "doc_id int, token_ids array<int>",
    )
    assert codec.decode(df.coalesce(1)).collect() == [
        (0, ""),
        (1, ""),
        (2, "a" + "\ufffd" * 3),
    ]
