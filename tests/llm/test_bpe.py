"""Tests for BPE encoding and decoding. All texts are synthetic."""

import json
import os
import random
import re
import struct
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from cliptrail.llm import bpe
from cliptrail.llm.codec import Codec
from cliptrail.llm.merges import LETTERS, PUNCTUATION, PlainWordEncoder
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, prose

TEXT_FRAGMENTS = [
    *"ae'sS 1.\n\t\xa0\u0301\u2003\x1c\x85Σ\u1100\u1161漢😀",
    "  ",
    "the",
    "<|endof",
    "text|>",
]
CHUNK_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=14).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return (
        str(path),
        Tokenizer.from_file(str(path)),
        Codec(path.read_text(encoding="utf-8")),
    )


def packed(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def round_trip(tokenizer, text):
    return tokenizer.decode(tokenizer.encode(text or "").ids, skip_special_tokens=False)


@settings(max_examples=400)
@given(st.lists(CHUNK_STRATEGY, min_size=1, max_size=5))
def test_joined_chunks_match_full_text_encoding_for_any_split(vocabulary, chunks):
    _, tokenizer, codec = vocabulary
    byte_chunks = [chunk.encode() for chunk in chunks]
    full_text = "".join(chunks)
    encoded_chunks = codec.encode(pa.array(byte_chunks)).to_pylist()
    assert encoded_chunks == [packed(tokenizer, chunk) for chunk in chunks]
    end_offsets = accumulate(map(len, byte_chunks))
    parts = [*zip(end_offsets, encoded_chunks, strict=True)]
    expected = packed(tokenizer, full_text)
    full_doc = (full_text.encode(), parts)
    first_chunk_doc = (byte_chunks[0], parts[:1])
    assert codec.join_all([full_doc, first_chunk_doc, full_doc]) == [
        expected,
        encoded_chunks[0],
        expected,
    ]


def test_plain_word_encoder_matches_reference_tokenizer(vocabulary):
    path, tokenizer, _ = vocabulary
    tokenizer_config = json.loads(Path(path).read_bytes())
    rng = random.Random(1)
    alphabet = re.findall(f"[{LETTERS}{PUNCTUATION}]", "".join(map(chr, range(0x500))))
    words = [
        template.replace("?", char)
        for char in alphabet
        for template in ("?", "a?b", ".?.", "?" * 9)
    ]
    for charset in (alphabet, "ab", "etaoinshrTé.,!-"):
        words += [
            "".join(rng.choices(charset, k=rng.randint(1, 32))) for _ in range(1500)
        ]
    words = [rng.choice(["", " ", "\n"]) + word for word in words]
    unsupported = [
        b"",
        b" ",
        b"it's",
        b"a1",
        b"a\n",
        b"\xc3",
        b"\xe9a",
        b"x" * 33,
        "İ".encode(),
    ]
    assert PlainWordEncoder.fits(tokenizer_config)
    is_plain, ids = PlainWordEncoder(tokenizer_config).encode(
        pa.array([*map(str.encode, words), *unsupported])
    )
    assert is_plain.tolist() == [True] * len(words) + [False] * len(unsupported)
    assert ids.to_pylist() == [packed(tokenizer, word) for word in words]


@pytest.mark.parametrize("change", ["added token", "normaliser"])
def test_plain_words_fall_back_to_tokenizer_for_unsupported_config(vocabulary, change):
    tokenizer = Tokenizer.from_file(vocabulary[0])
    text = "Une école, abakomi"
    if change == "added token":
        tokenizer.add_tokens(["bako"])
    else:
        tokenizer.normalizer = normalizers.NFD()
    assert not PlainWordEncoder.fits(json.loads(tokenizer.to_str()))
    ids = Codec(tokenizer.to_str()).encode(pa.array([text.encode()]))
    assert ids.to_pylist() == [packed(tokenizer, text)]


def test_encode_reuses_shared_passages_and_matches_reference_tokenizer(
    spark, vocabulary
):
    path, tokenizer, _ = vocabulary
    passage = prose(0, 300, "é ko 漢 it's <|endoftext|> 7 Σ")
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(n, n)}{passage}{prose(n + 9, n)}" for n in range(6)),
    ]
    texts += [prose(7, 50_000) + passage, passage, passage]
    doc_ids = [*range(len(texts) - 3), None, -1, -1]
    encoded_df = bpe.encode(
        documents(spark, texts, doc_ids), path, chunk_bytes=32, with_decoded=True
    )
    encoded_df = spark.createDataFrame(encoded_df.toArrow())
    expected = [
        (doc_id, packed(tokenizer, text), round_trip(tokenizer, text))
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert_rows(encoded_df, "doc_id ids decoded", expected)
    assert_rows(
        bpe.decode(encoded_df, path),
        "doc_id text",
        [(doc_id, text) for doc_id, _, text in expected],
    )
    assert (
        encoded_df.filter(encoded_df.reused_bytes > 0.9 * len(passage.encode())).count()
        == 9
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark, vocabulary):
    encoded_df = make_df(
        spark, "doc_id long, ids binary", [(1, None), (2, b"\xff" * 4)]
    )
    assert_rows(bpe.decode(encoded_df, vocabulary[0]), "text", [("",), ("",)])


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="white space"):
        Codec('{"pre_tokenizer": null, "model": {}}').check()
