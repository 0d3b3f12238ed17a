"""Text fingerprints whose similarity reflects how well one text would compress with the other's dictionary.

Based on the Lempel-Ziv Jaccard distance (Raff and Nicholas, 2017). Each text is parsed into the phrases of its
Lempel-Ziv dictionary. The smallest phrase hashes form a uniform sample (a bottom-k sketch) used to estimate the Jaccard
similarity of two dictionaries. No tokenizer or word segmentation is required.
"""

from base64 import b64decode, b64encode
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from casemill.llm.frames import select_id_and_text

SIGNATURE_SIZE = 128

_HASH_DTYPE = np.dtype("<u4")

# CRC-32 is fast but linear. Multiplying by this odd constant (2^32 / golden ratio) scrambles the hash order.
_HASH_MULTIPLIER = 0x9E3779B1


def extract_phrases(text: str) -> set[str]:
    """Parse a text left to right into the shortest unseen phrases. A trailing phrase already seen is ignored."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(text: str | None, size: int) -> str:
    if not text:
        return ""
    phrases = extract_phrases(text)
    hashes = np.fromiter(
        map(crc32, map(str.encode, phrases)), _HASH_DTYPE, len(phrases)
    )
    hashes *= _HASH_MULTIPLIER
    hashes.sort()
    distinct_hashes = np.concatenate(
        (hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
    )
    return b64encode(distinct_hashes[:size].tobytes()).decode()


def _signature_similarity(
    left: str | None, right: str | None, size: int
) -> float | None:
    if left is None or right is None:
        return None
    hashes = np.frombuffer(b64decode(left) + b64decode(right), _HASH_DTYPE)
    hash_counts = np.unique(hashes, return_counts=True)[1][:size]
    return (
        np.count_nonzero(hash_counts == 2) / len(hash_counts)
        if len(hash_counts)
        else 1.0
    )


def compute_fingerprints(*texts: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with one fingerprint per text: its ``size`` smallest phrase hashes, Base64-encoded.

    Texts are parsed in full, and identical texts have identical fingerprints. A null or empty text maps to the empty
    string. Results are cached per batch across all columns, so a text repeated within a batch is parsed once.
    """

    @arrow_udf("array<string>")
    def phrase_signatures(*columns: pa.Array) -> pa.Array:
        signature_cache = {}

        def get_signature(text: pa.Scalar) -> str:
            digest = xxhash.xxh3_128_digest(text.as_buffer() or b"")
            if digest not in signature_cache:
                signature_cache[digest] = _compute_signature(text.as_py(), size)
            return signature_cache[digest]

        return pa.array(
            [list(map(get_signature, row)) for row in zip(*columns)],
            pa.list_(pa.string()),
        )

    return phrase_signatures(*texts)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the fraction (0 to 1) of the ``size`` smallest hashes across two fingerprints that appear in both.

    This estimates the dictionaries' Jaccard similarity with a standard error of at most ``0.5 / sqrt(size)``. Two empty
    texts have similarity 1, and a null fingerprint returns null. ``size`` must not exceed the fingerprint size.
    """

    @arrow_udf("double")
    def signature_similarity(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.array(
            [
                _signature_similarity(*pair, size)
                for pair in zip(lefts.to_pylist(), rights.to_pylist())
            ],
            pa.float64(),
        )

    return signature_similarity(left, right)


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of every row, including duplicates, without a shuffle."""
    return select_id_and_text(docs).select(
        "doc_id", compute_fingerprints("text", size=size)[0].alias("fingerprint")
    )
