"""Tokenize batches of texts into words within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A task's intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 2 << 20

# Added to each row's text size, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def flatten_non_empty(string_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty strings of all lists, in order, and their count per list."""
    values = string_lists.flatten()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    parent_indices = string_lists.value_parent_indices().to_numpy()[is_non_empty]
    return values.filter(is_non_empty), np.bincount(
        parent_indices, minlength=len(string_lists)
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words and the word count per text (0 for null)."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def encode_words(texts: pa.Array) -> TokenizedTexts:
    """Split the texts on ASCII whitespace and dictionary-encode the words."""
    words, lengths = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def compute_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return evenly sized row slices of about ``limit`` bytes or less, never splitting a text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    total_bytes = max(1, int(sizes.sum()))
    slice_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // limit) // total_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the size of its ``text`` column, using `compute_text_slices`."""
    for batch in batches:
        for row_slice in compute_text_slices(batch["text"], limit):
            yield batch[row_slice]
        _release_memory()


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in compute_text_slices(texts)]
        )
        _release_memory()
        return result

    return F.arrow_udf(apply_in_slices, return_type)(text.cast("string"))


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so idle workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
