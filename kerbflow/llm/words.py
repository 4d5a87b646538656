"""Vectorised text normalisation and word splitting.

Each byte translation table lower-cases A-Z and replaces separators with spaces. All separators are
ASCII, so the tables can be applied to UTF-8 without decoding.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.arrays import to_byte_buffer, from_byte_buffer


def _build_translation_table(separator_pattern: bytes) -> bytes:
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TRANSLATION = _build_translation_table(rb"\s")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[^0-9a-z\x80-\xff]")
NON_LETTER_TRANSLATION = _build_translation_table(rb"[^a-z\x80-\xff]")


def normalize_texts(texts: pa.Array, translation_table: bytes) -> pa.Array:
    """Apply ``translation_table`` to each text, preserving character offsets."""
    content, offsets = to_byte_buffer(texts)
    return from_byte_buffer(content.translate(translation_table), offsets, pa.string())


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    blank_as_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    return pc.ascii_split_whitespace(blank_as_null).fill_null([])
