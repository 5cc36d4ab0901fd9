"""Score texts with a backoff n-gram automaton trained on the corpus itself.

The model is never pruned, so it grows with the corpus and does not fit on one machine. Instead:

1. Texts are encoded into blocks of bounded size.
2. For each order, every block sends its distinct n-grams and their training counts to shards
   partitioned by hash. Each shard sums them and returns the corpus-wide counts to each block.
   A frequent n-gram costs one entry per block, and a word's n-grams are spread across shards.
3. Each block compiles the responses into the part of the automaton reachable from its texts, and
   traverses it once.

N-grams are identified by 64-bit hashes. All n-grams for a (block, shard) pair are packed into one
row, and no Python code runs per row, so the work stays linear even if a row holds a single n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import (
    PACKED_SEGMENT_TYPE,
    join_bytes,
    lengths_to_offsets,
    pack,
    pack_segments,
    unpack,
    unpack_segments,
)
from coursemill.llm.automaton import END_LABEL, TokenStream, build_automaton
from coursemill.llm.frames import group_by_partition_id, checkpoint_to_scratch
from coursemill.llm.words import encode_words, hash_words, split_batches

_BLOCK_SCHEMA = (
    "block long, ids array<{id}>, training array<boolean>, vocabulary binary, labels binary,"
    " tokens long, train_tokens long"
)
_COUNT_REQUEST_SCHEMA = f"shard int, block long, first_hash long, hash_steps {PACKED_SEGMENT_TYPE}, counts {PACKED_SEGMENT_TYPE}"
_COUNT_RESPONSE_SCHEMA = (
    f"block long, shard int, counts {PACKED_SEGMENT_TYPE}, distinct_seen long"
)
_SCORE_SCHEMA = (
    "id {id}, training boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_texts(
    documents: DataFrame,
    training: Column,
    *,
    order: int = 3,
    prior: float = 1000.0,
    block_bytes: int = 5 << 20,
    shard_ngrams: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and use it to score all rows.

    Texts are split on ASCII whitespace after lowercasing A-Z, and an end token is appended.
    Unigrams use add-one smoothing, with one pseudocount shared by all out-of-vocabulary words. Each
    higher order is smoothed towards the next lower one, weighted as ``prior`` observations.
    ``block_bytes`` and ``shard_ngrams`` bound per-task memory and never change the result.

    Returns one row per input row: the id, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``base_score``) and the full model (``score``).

    A null or empty text has only the end token. A null ``training`` counts as false. Ids are passed
    through, so they may be null or duplicated, and duplicate rows each count towards training.
    Without training rows all scores are 0. Empty input returns no rows. Other columns are ignored.
    """
    if order < 2 or prior <= 0:
        raise ValueError("The order must be at least 2, and the prior positive")
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(
        partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA.format(id=id_type)
    )
    blocks = checkpoint_to_scratch(encoded, "token-blocks")
    total_tokens, train_tokens = _sum_columns(blocks, "tokens", "train_tokens")
    shards = max(
        -(-total_tokens // shard_ngrams),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    responses = [_count_corpus_ngrams(blocks, n, shards) for n in range(1, order + 1)]
    (vocab_size,) = _sum_columns(responses[0], "distinct_seen")
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, responses).groupBy("block")
    )

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, prior, train_tokens, vocab_size)

    return cogrouped.applyInArrow(
        score_group, _SCORE_SCHEMA.format(id=id_type)
    ).withColumnRenamed("id", id_column)


def _sum_columns(rows: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _count_corpus_ngrams(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return corpus-wide training counts for n-grams of one order, packed per block and shard."""
    streams = blocks.select("block", "training", "vocabulary", "labels")
    requests = streams.mapInArrow(
        partial(_build_count_requests, order, shards), _COUNT_REQUEST_SCHEMA
    )
    responses = group_by_partition_id(requests, "shard", shards).applyInArrow(
        _aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA
    )
    return checkpoint_to_scratch(responses, f"counts-{order}").withColumn(
        "order", F.lit(order)
    )


def _encode_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as one row per block. Frequent words get small labels for better compression."""
    for block_index, batch in enumerate(split_batches(batches, block_bytes)):
        words = encode_words(pc.ascii_lower(batch["text"]))
        ids_by_frequency = np.argsort(-np.bincount(words.ids), kind="stable")
        id_to_label = np.empty(len(ids_by_frequency), np.int32)
        id_to_label[ids_by_frequency] = np.arange(len(ids_by_frequency)) + END_LABEL + 1
        labels = np.insert(id_to_label[words.ids], np.cumsum(words.lengths), END_LABEL)
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "ids": pa.ListArray.from_arrays([0, len(batch)], batch["id"]),
                "training": pa.ListArray.from_arrays(
                    [0, len(batch)], batch["training"]
                ),
                "vocabulary": [
                    zstandard.compress(
                        join_bytes(words.vocabulary.take(ids_by_frequency))
                    )
                ],
                "labels": [pack(labels)],
                "tokens": [len(labels)],
                "train_tokens": [int((words.lengths[is_training] + 1).sum())],
            }
        )


def _decode_stream(block: pa.Table | pa.RecordBatch) -> TokenStream:
    """Decode one block's tokens. The end token is hashed as the empty string, never a real word."""
    words = [b"", *zstandard.decompress(block["vocabulary"][0].as_py()).split()]
    labels = unpack(block["labels"][0].as_py()).astype(np.int32)
    return TokenStream(labels, hash_words(pa.array(words, pa.large_binary())))


def _build_count_requests(
    order: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition n-gram hashes into requests, so responses sorted by shard keep hash order."""
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        stream = _decode_stream(block)
        positions, hashes = next(islice(stream.ngrams(), order - 1, None))
        is_training = block["training"][0].values.to_numpy(zero_copy_only=False)
        held_out = hashes[~np.repeat(is_training, stream.text_lengths())[positions]]
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        counts -= np.bincount(
            np.searchsorted(unique_hashes, np.sort(held_out)), minlength=len(counts)
        )
        shard_ids = (unique_hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(
            32
        )
        starts = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1))
        offsets = np.append(starts, len(unique_hashes))
        deltas = np.diff(unique_hashes, prepend=np.uint64(0))
        deltas[starts] = 0
        yield pa.record_batch(
            {
                "shard": shard_ids[starts].astype(np.int32),
                "block": pa.repeat(block["block"][0], len(starts)),
                "first_hash": unique_hashes[starts].view(np.int64),
                "hash_steps": pack_segments(deltas, offsets),
                "counts": pack_segments(counts, offsets),
            }
        )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's counts. The first row also holds its number of distinct training n-grams."""
    hashes, offsets = unpack_segments(questions["hash_steps"])
    np.cumsum(hashes, out=hashes)
    first_hashes = questions["first_hash"].to_numpy().view(np.uint64)
    hashes += np.repeat(first_hashes - hashes[offsets[:-1]], np.diff(offsets))
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(ngram_ids, unpack_segments(questions["counts"])[0]).astype(
        np.int64
    )
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": pack_segments(totals[ngram_ids], offsets),
            "distinct_seen": np.count_nonzero(totals)
            * (np.arange(len(questions)) == 0),
        }
    )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    prior: float,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    stream = _decode_stream(block)
    counts = [_unpack_ngram_counts(responses, n) for n in range(1, order + 1)]
    counts[0] = counts[0][np.unique(stream.label_hashes, return_inverse=True)[1]]
    unigram_probs = (counts[0] + 1) / (train_tokens + vocab_size + 1)
    log_probs = build_automaton(stream, counts, unigram_probs, prior).traverse(
        stream.labels
    )
    lengths = stream.text_lengths()
    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "id": block["ids"][0].values,
            "training": block["training"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[stream.labels], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[stream.labels], starts
            ),
            "score": np.add.reduceat(log_probs, starts),
        }
    )


def _unpack_ngram_counts(responses: pa.Table, order: int) -> np.ndarray:
    segments = responses.filter(pc.equal(responses["order"], order)).sort_by("shard")[
        "counts"
    ]
    return unpack_segments(segments)[0].view(np.int64)
