"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemill.llm.arrays import (
    to_binary_array,
    from_binary_array,
    slice_batches,
    offsets,
    run_sums,
    split_words,
)

# Token ids are serialized between operators as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHED_WORD_BYTES = 8 << 20
_SPACING_PROBE = " It's  a\tword,\r\nand 12 moreÉtés3. "

# The code points of the Latin, Greek and Cyrillic alphabets.
_ALPHABET_CODE_POINTS = range(0x530)


class Encoder:
    """Encodes a document as its token ids, without special tokens, followed by ``end_id``. Null is treated as empty.

    ``file`` is the path to a tokenizer JSON file, absolute or relative to ``$TOKENIZER_DIR``. Its contents are
    serialized with the tasks. Set ``drops_whitespace`` if the tokenizer uses whitespace only as a word separator: each
    task then encodes each distinct word once, which produces the same ids several times faster.
    """

    def __init__(self, file: str, end_id: int, drops_whitespace: bool = False):
        self._definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(
            encoding="utf-8"
        )
        self._end_id = end_id
        self._drops_whitespace = drops_whitespace
        tokenizer = self._tokenizer()
        probe = pa.array([_SPACING_PROBE])
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        if drops_whitespace and not np.array_equal(
            _WordEncoder(tokenizer)(probe)[0], _encode_whole_texts(tokenizer, probe)[0]
        ):
            raise ValueError(f"the ids of {file} depend on white space")

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode ``text`` in bounded-size slices, yielding (batch, concatenated token ids, token count per row)."""
        encode_fn = (
            _WordEncoder(self._tokenizer())
            if self._drops_whitespace
            else partial(_encode_whole_texts, self._tokenizer())
        )
        for batch in slice_batches(batches):
            ids, lengths = encode_fn(batch["text"])
            yield batch, np.insert(ids, offsets(lengths)[1:], self._end_id), lengths + 1


def _encode_whole_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])


class _TokenCache:
    """Caches each string's token ids as bytes. When full, evicts the newer half, which tends to be less frequent."""

    def __init__(self, encode_fn: Callable[[list[str]], Iterable[Iterable[int]]]):
        self._work_out = encode_fn
        self._strings = pa.array([""])
        self._ids = pa.array([b""])

    def __call__(self, strings: pa.Array) -> pa.BinaryArray:
        while len(self._strings) > 1 and self._strings.nbytes > _CACHED_WORD_BYTES:
            self._strings, self._ids = (
                self._strings[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        n_cached = len(self._strings)
        dict_encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        ids, bounds = [], [0]
        if (
            cache_misses := dict_encoded.dictionary[n_cached:]
            .to_numpy(zero_copy_only=False)
            .tolist()
        ):
            for token_ids in self._work_out(cache_misses):
                ids += token_ids
                bounds.append(len(ids))
        self._strings = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [
                self._ids,
                to_binary_array(
                    np.fromiter(ids, TOKEN_ID_DTYPE, len(ids)), np.diff(bounds)
                ),
            ]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])


class _WordEncoder:
    """Encodes texts word by word.

    Normalization and pre-tokenization dominate tokenizer run time, so each letter's normalized form is precomputed and
    a word's alphabetic prefix is passed directly to the model. Everything else goes through the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        normalized = self._letter_spellings()
        self._letters = "".join(normalized)
        self._translation = str.maketrans(normalized)
        self._ignores_case = all(
            normalized.get(letter) == normalized.get(letter.lower())
            for letter in ascii_uppercase
        )
        delimiters = [
            char
            for char in punctuation + digits
            if self._pieces(f"a{char}") == ["a", *self._pieces(char)]
        ]
        self._stops = pa.array(["", *delimiters])
        self._runs = _TokenCache(self._through_model)
        self._rests = _TokenCache(
            lambda suffixes: (
                tokenizer.encode(suffix, add_special_tokens=False).ids
                for suffix in suffixes
            )
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _letter_spellings(self) -> dict[str, str]:
        """Map letters to their normalized forms, skipping any that split a word or start an added token."""
        initials = {
            token.content[:1].lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        normalized = {}
        for letter in filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)):
            pieces = self._pieces(f"a{letter}a")
            if (
                len(pieces) == 1
                and pieces[0][0] == pieces[0][-1] == "a"
                and letter.lower() not in initials
            ):
                normalized[letter] = pieces[0][1:-1]
        return normalized

    def _through_model(self, prefixes: list[str]) -> Iterator[list[int]]:
        pieces = " ".join(prefixes).translate(self._translation).split(" ")
        return (
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, pieces)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, words_per_text = split_words(texts)
        word_bytes, sizes = from_binary_array(words.cast(pa.binary()), np.uint8)
        suffixes = pc.utf8_ltrim(words, self._letters)
        can_split = pc.is_in(pc.utf8_slice_codeunits(suffixes, 0, 1), self._stops)
        suffix_sizes = np.where(can_split, pc.binary_length(suffixes), sizes)
        parts = to_binary_array(
            word_bytes, np.column_stack((sizes - suffix_sizes, suffix_sizes)).ravel()
        ).view(pa.string())
        prefixes, suffixes = (
            parts.take(np.arange(start, len(parts), 2)) for start in range(2)
        )
        prefixes = pc.ascii_lower(prefixes) if self._ignores_case else prefixes
        encoded = pc.binary_join_element_wise(
            self._runs(prefixes), self._rests(suffixes), b""
        )
        ids, lengths = from_binary_array(encoded.take(word_indices), TOKEN_ID_DTYPE)
        return ids, run_sums(lengths, words_per_text)
