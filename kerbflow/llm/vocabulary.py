"""A byte-level BPE vocabulary and the pre-tokenisation of texts into words.

Normalisation and pre-tokenisation use the components defined in the tokenizer file, run by the
``tokenizers`` library, since they depend on its Unicode tables. They run once per distinct chunk in
a batch. Most chunks are a single word of ordinary letters; the library's behaviour on those is
probed at load time and then reproduced in a vectorised fast path.
"""

import json
import re
from dataclasses import dataclass, replace
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbflow.llm.arrays import (
    to_byte_buffer,
    to_code_points,
    from_byte_buffer,
    list_lengths,
    lengths_to_offsets,
    segment_sums,
)


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(0x100)]
    return "".join(
        chr(byte if is_visible else next(unused_code_points))
        for byte, is_visible in enumerate(visible)
    )


BYTE_ALPHABET = _byte_alphabet()
_BYTE_CODE_POINTS = to_code_points([BYTE_ALPHABET])[0]

# Special tokens are encoded as one-character words from this code point up, so they never merge.
_FIRST_SPECIAL = ord(max(BYTE_ALPHABET)) + 1

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_PROBE_TEXT = "It's a  Tést, 12 3 \n\nof x1 a.b_c - 'em\n字 "

# Latin, Greek and Cyrillic letters, no two of which combine when a text is normalised.
_ORDINARY_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizer.json`` file, prepared for BPE merging."""

    tokens: list[str]
    special_tokens: list[str]
    # Symbol ids indexed by code point, for word-internal and word-final positions.
    inner_ids: np.ndarray
    final_ids: np.ndarray
    # Rows of (left id, right id, merged id), ordered by merge rank.
    merges: np.ndarray
    decodes_bytes: bool
    splitter_json: str
    # Fast path: a run of these letters is one word, transformed only by the two flags below.
    plain_letters: str = ""
    lower_cases: bool = False
    keeps_space: bool = False

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file on the driver; executors do not need a copy."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        decoder = spec["decoder"] and spec["decoder"]["type"]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = {byte + ending for byte in BYTE_ALPHABET for ending in ("", suffix)}
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(" " in token["content"] for token in added_tokens)
            or not symbols <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = model["vocab"] | special_ids
        if sorted(ids.values()) != list(range(len(ids))):
            raise ValueError(f"the ids of {path} have gaps")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]

        def build_symbol_ids(ending: str) -> np.ndarray:
            byte_ids = [
                ids.get(chr(code_point) + ending, -1)
                for code_point in range(_FIRST_SPECIAL)
            ]
            return np.array([*byte_ids, *special_ids.values()], np.int32)

        splitter_spec = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        splitter_spec["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        vocabulary = cls(
            tokens=sorted(ids, key=ids.get),
            special_tokens=list(special_ids),
            inner_ids=build_symbol_ids(""),
            final_ids=build_symbol_ids(suffix),
            merges=np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], int
            ).reshape(-1, 3),
            decodes_bytes=decoder is not None,
            splitter_json=json.dumps(splitter_spec),
        )
        if not _Splitter(vocabulary).keeps_chunks_apart():
            raise ValueError(
                f"{path} does not end its words of bytes where runs of letters end"
            )
        return vocabulary._with_plain_letters()

    def plain_words(self, chunks: pa.Array) -> pa.Array:
        """Normalise chunks that consist of an optional space and a run of ``plain_letters``."""
        words = chunks if self.keeps_space else pc.ascii_ltrim_whitespace(chunks)
        return pc.utf8_lower(words) if self.lower_cases else words

    def _with_plain_letters(self) -> "Vocabulary":
        """Enable the fast path for letters where ``plain_words`` matches the library's output."""
        split = _Splitter(self).words
        sample = "".join(split(" A"))
        candidate = replace(
            self, lower_cases=sample.endswith("a"), keeps_space=len(sample) > 1
        )

        def matches_library(letter: str) -> bool:
            chunks = [letter, f" {letter}a{letter}{letter}"]
            word_bytes = (
                candidate.plain_words(pa.array(chunks)).cast(pa.binary()).to_pylist()
            )
            encoded_words = [
                "".join(BYTE_ALPHABET[byte] for byte in word) for word in word_bytes
            ]
            return all(
                split(chunk) == [word] for chunk, word in zip(chunks, encoded_words)
            )

        return replace(
            candidate, plain_letters="".join(filter(matches_library, _ORDINARY_LETTERS))
        )


class _Splitter:
    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.splitter_json)
        self._normalise = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = vocabulary.special_tokens
        self._special_words = {
            token: chr(_FIRST_SPECIAL + i) for i, token in enumerate(special_tokens)
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def words(self, chunk: str) -> list[str]:
        words = []
        for part in self._special.split(chunk):
            if part in self._special_words:
                words.append(self._special_words[part])
            else:
                spans = self._pre_tokenizer.pre_tokenize_str(self._normalise(part))
                words += [word for word, _ in spans]
        return words

    def keeps_chunks_apart(self) -> bool:
        if self._pre_tokenizer is None:
            return False
        expected, (chunks, _) = self.words(_PROBE_TEXT), _split_into_chunks(
            pa.array([_PROBE_TEXT]), []
        )
        actual = [word for chunk in chunks.to_pylist() for word in self.words(chunk)]
        return expected == actual and set("".join(expected)) <= set(BYTE_ALPHABET)


def _split_into_chunks(
    texts: pa.Array, special_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries; return the chunks and each text's chunk offset.

    Splits fall between an ASCII letter and an ASCII non-letter, and before a space that does not
    follow whitespace.
    """
    content, text_offsets = to_byte_buffer(texts)
    data = np.frombuffer(content, np.uint8)
    reserved = "".join(special_tokens)
    delimiter_table = bytes(
        not (char.isalpha() or char in reserved) for char in map(chr, range(0x80))
    )
    is_delimiter = np.frombuffer(content.translate(delimiter_table + bytes(0x80)), bool)
    is_letter = (data | 0x20) - ord("a") < 26

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_delimiter[1:]
    spaces = (
        np.flatnonzero((data[2:] == 0x20) & (data[1:-1] > 0x20) & ~is_letter[1:-1]) + 2
    )
    is_ambiguous = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary[spaces[~is_ambiguous]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(content, boundaries, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


class _SplitResult(NamedTuple):
    """Distinct words encoded in the byte alphabet, and the word indices of each chunk."""

    characters: np.ndarray
    word_lengths: np.ndarray
    chunk_words: np.ndarray
    words_per_chunk: np.ndarray


def _split_plain(chunks: pa.Array, vocabulary: Vocabulary) -> _SplitResult:
    words = pc.dictionary_encode(vocabulary.plain_words(chunks))
    content, offsets = to_byte_buffer(words.dictionary)
    characters = _BYTE_CODE_POINTS[np.frombuffer(content, np.uint8)]
    return _SplitResult(
        characters,
        np.diff(offsets),
        words.indices.to_numpy(),
        np.ones(len(chunks), int),
    )


def _split_general(
    chunks: pa.Array, vocabulary: Vocabulary, first_number: int
) -> _SplitResult:
    word_lists = list(
        map(_Splitter(vocabulary).words, chunks.to_numpy(zero_copy_only=False))
    )
    words = pa.array(word_lists, pa.list_(pa.string()))
    encoded = pc.dictionary_encode(words.flatten())
    chars_and_lengths = to_code_points(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return _SplitResult(
        *chars_and_lengths,
        encoded.indices.to_numpy() + first_number,
        list_lengths(words),
    )


@dataclass(frozen=True)
class Words:
    """The distinct words in a batch of texts, with the indices that map them back to each text.

    ``symbols`` holds the concatenated byte ids of all words. Each entry in ``levels`` is a pair of
    child indices and parent offsets: first words within chunks, then chunks within texts.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Vocabulary) -> "Words":
        chunks, chunk_offsets = _split_into_chunks(texts, vocabulary.special_tokens)
        chunks = pc.dictionary_encode(chunks)
        # With no plain letters, this character class is empty and matches nothing.
        letter_class = rf"[{vocabulary.plain_letters}\P{{Any}}]"
        is_plain = pc.match_substring_regex(chunks.dictionary, f"^ ?{letter_class}+$")
        plain = _split_plain(chunks.dictionary.filter(is_plain), vocabulary)
        general = chunks.dictionary.filter(pc.invert(is_plain))
        general = _split_general(
            general, vocabulary, first_number=len(plain.word_lengths)
        )
        split = _SplitResult(*map(np.concatenate, zip(plain, general)))

        offsets = lengths_to_offsets(split.word_lengths)
        symbols = vocabulary.inner_ids[split.characters]
        symbols[offsets[1:] - 1] = vocabulary.final_ids[
            split.characters[offsets[1:] - 1]
        ]
        chunk_ranks = (
            pc.rank(is_plain, "descending", tiebreaker="first").to_numpy().astype(int)
            - 1
        )
        levels = [
            (split.chunk_words, lengths_to_offsets(split.words_per_chunk)),
            (chunk_ranks[chunks.indices.to_numpy()], chunk_offsets),
        ]
        return cls(symbols, offsets, levels)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per distinct word, over the words of each text."""
        for indices, offsets in self.levels:
            values = segment_sums(values[indices], offsets)
        return values

    def join_per_text(self, values: pa.Array) -> pa.Array:
        """Concatenate binary ``values``, one per distinct word, over the words of each text."""
        for indices, offsets in self.levels:
            values = pc.binary_join(
                pa.ListArray.from_arrays(offsets, values.take(indices)), b""
            )
        return values
