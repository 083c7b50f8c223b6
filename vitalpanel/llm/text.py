"""Words and word hashes of UTF-8 texts, for use inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def utf8_texts(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    z = values + _STEP
    z = (z ^ (z >> np.uint64(30))) * _MIX_1
    z = (z ^ (z >> np.uint64(27))) * _MIX_2
    return z ^ (z >> np.uint64(31))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    if not tokens:
        return np.empty(0, np.uint64)
    array = np.empty(len(tokens), object)
    array[:] = tokens
    return pd.util.hash_array(array, categorize=False)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, from the words' hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count]
    for shift in range(1, size):
        out = mix(out) + hashes[shift:shift + count]
    return mix(out)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` lower-cased words.

    A text of fewer words has its whole sequence as the only shingle; a text without words has none.
    Only A-Z are lower-cased.
    """
    tokens = words(text.lower()) if text else []
    if not tokens:
        return np.empty(0, np.uint64)
    return np.unique(gram_hashes(word_hashes(tokens), min(size, len(tokens))))


def batches_with(batches: Iterator[pa.RecordBatch], make) -> Iterator[pa.RecordBatch]:
    """Apply ``make`` to each non-empty batch."""
    for batch in batches:
        if batch.num_rows:
            yield make(batch)
