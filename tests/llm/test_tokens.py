"""Tests for BPE encoding, decoding and token counting against the ``tokenizers`` library."""

import json
import random
import struct
import sys
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kerbflow.llm import queries
from kerbflow.llm.bpe import decode, encode
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_doc_id,
    documents,
    read,
    tokenizer_file,
)

WITH_WORD_ENDS = "word_bpe_49k.json"
LOSSLESS = "byte_bpe_50k.json"


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def random_texts(count: int) -> list[str]:
    """Generate random strings of Unicode whitespace, special tokens and arbitrary characters."""
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *[" "] * 25,
        *"aaeΣİ'st1.́᠎​",
        "'ll",
        "the",
        "<|endoftext|>",
    ]

    def random_fragment() -> str:
        code_point = rng.randrange(rng.choice([0x250, 0xD800, sys.maxunicode]))
        is_surrogate = 0xD800 <= code_point < 0xE000
        return (
            rng.choice(fragments)
            if is_surrogate or rng.random() < 0.8
            else chr(code_point)
        )

    return [
        "".join(random_fragment() for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def test_round_trip_and_token_count_queries_match_reference(spark, corpus_dir):
    reference = Tokenizer.from_file(tokenizer_file(WITH_WORD_ENDS))
    expected_digests = Counter()
    expected_counts = Counter()
    for doc_id, text in read(corpus_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        expected_digests[
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        ] += 1
        expected_counts[
            doc_id, len((text or "").encode()), len(ids), len(ids) > 2048
        ] += 1
    assert to_multiset(queries.bpe_round_trip(spark, corpus_dir)) == expected_digests
    assert to_multiset(queries.token_counts(spark, corpus_dir)) == expected_counts


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, LOSSLESS])
def test_encode_matches_reference_for_arbitrary_characters_and_word_lengths(name):
    merge_tie_texts = [
        unit * repeats
        for unit in ("a", "ab", "!")
        for repeats in (*range(1, 12), 48, 95, 96, 97)
    ]
    texts = [*random_texts(3000), *merge_tie_texts]
    reference, vocabulary = Tokenizer.from_file(
        path := tokenizer_file(name)
    ), Vocabulary.load(path)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    docs_df = documents(*texts)
    assert collect_by_doc_id(encode(docs_df, vocabulary), "ids") == list(
        map(packed, expected)
    )
    assert collect_by_doc_id(count_tokens(docs_df, vocabulary), "n_tokens") == list(
        map(len, expected)
    )


def test_lossless_vocabulary_round_trips_text():
    vocabulary = Vocabulary.load(tokenizer_file(LOSSLESS))
    texts = [*EDGE_CASE_TEXTS, *random_texts(200)]
    decoded_df = decode(encode(documents(*texts), vocabulary), vocabulary)
    assert collect_by_doc_id(decoded_df, "text") == [text or "" for text in texts]


@pytest.mark.parametrize("name", [WITH_WORD_ENDS, LOSSLESS])
def test_decode_matches_reference_for_arbitrary_ids(spark, name):
    rng = random.Random(0)
    id_lists = [
        [],
        [49407, 50256],
        *(rng.choices(range(n), k=30) for n in (256, 60_000) * 50),
    ]
    rows = [*enumerate(map(packed, id_lists)), (len(id_lists), None)]
    reference, vocabulary = Tokenizer.from_file(
        path := tokenizer_file(name)
    ), Vocabulary.load(path)
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids binary"), vocabulary
    )
    expected = [reference.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_by_doc_id(decoded_df, "text") == [*expected, ""]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The input is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    vocabulary = Vocabulary.load(tokenizer_file(LOSSLESS))
    assert collect_by_doc_id(
        encode(docs_df, vocabulary, with_decoded=True), "decoded"
    ) == ["a�"]


@pytest.mark.parametrize(
    "change", [{"decoder": {"type": "Fuse"}}, {"pre_tokenizer": {"type": "Whitespace"}}]
)
def test_load_rejects_unsupported_tokenizer(tmp_path, change):
    spec = json.loads(Path(tokenizer_file(LOSSLESS)).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(json.dumps(spec | change))
    with pytest.raises(ValueError, match="other.json"):
        Vocabulary.load(tmp_path / "other.json")
