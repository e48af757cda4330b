"""Test the BPE transducer against a reference encoder and tiktoken, and check that decoding round-trips exactly."""

import hashlib
import random
import struct
import unicodedata
from itertools import batched

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfatlas.llm.jobs import token_round_trip
from shelfatlas.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from shelfatlas.llm.transducer import MergeTransducer, Utf8StreamDecoder
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    random_text,
    sample_texts,
    with_clashing_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}

# Boundary values of the byte ranges that UTF-8 distinguishes.
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def reference_bpe_encode(ranks, data):
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], n)
        for n, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        n = min(pairs)[1]
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", max_size=40), max_size=8),
)
def test_transducer_matches_reference_bpe_for_any_vocabulary(tokens, pieces):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    transducer = MergeTransducer(ranks, max_transitions=30)
    assert [transducer.encode(p.encode()) for p in pieces] == [
        reference_bpe_encode(ranks, p.encode()) for p in pieces
    ]


def test_lookahead_is_bounded_for_long_inputs(tokenizer):
    transducer = MergeTransducer(tokenizer.ranks)
    for piece in (
        b"a" * 50_000,
        b"-" * 50_000,
        b"the" * 20_000,
        random_text(random.Random(1), 3000).encode(),
    ):
        transducer.encode(piece)
    assert transducer.lookahead() <= 2 * max(map(len, tokenizer.ranks))


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=5)))
def test_stream_decoder_matches_builtin_decode_for_any_chunking(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert decoded == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_decoder_emits_complete_characters_immediately():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "aé😀".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    assigned = [
        chr(code) for code in range(0x3400) if unicodedata.category(chr(code)) != "Cn"
    ]
    texts = [
        None,
        "",
        "",
        " ",
        "it's  WE'LL \n\n  x\t",
        "<|endoftext|>",
        "日本語😀" * 3000,
        "z" * 20_000,
    ]
    texts += [
        random_text(random.Random(2), 30_000),
        "".join(f"a{char}b {char}{char} 1{char}." for char in assigned),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    encoded = docs.select("text", tokenizer.encode("text").alias("ids"))
    result = encoded.withColumn("decoded", tokenizer.decode("ids"))
    assert_rows_equal(
        result, [(text, expected_ids(text or ""), text or "") for text in texts]
    )
    assert result.limit(0).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    ids = spark.sql("VALUES (array(97, NULL, -1, 999, 195)), (NULL), (array())")
    assert_rows_equal(
        ids.select(Tokenizer(SINGLE_BYTES).decode("col1")), [("a����",), ("",), ("",)]
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


def test_sample_report_matches_tiktoken(spark, small_sample, expected_ids):
    def summarize(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(x).hexdigest()
            for x in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )

    assert_rows_equal(
        token_round_trip(spark, small_sample),
        [(n, *summarize(text)) for n, text in sample_texts(small_sample)],
    )
    assert (
        token_round_trip(spark, {"documents": make_documents(spark, [])}).collect()
        == []
    )


def test_characters_from_newer_unicode_versions_match_tiktoken(
    spark, tokenizer, expected_ids
):
    unassigned = "".join(
        char for char in map(chr, range(0x110000)) if unicodedata.category(char) == "Cn"
    )
    chars = regex.findall(r"[\p{L}\p{N}]", unassigned) * 2
    texts = [
        "".join(f"a{char}'s 1{char}.'t {char}" for char in batch)
        for batch in batched(chars, 500)
    ]
    encoded = (
        make_documents(spark, enumerate(texts))
        .coalesce(1)
        .select("doc_id", tokenizer.encode("text"))
    )
    assert dict(encoded.collect()) == dict(enumerate(map(expected_ids, texts)))
