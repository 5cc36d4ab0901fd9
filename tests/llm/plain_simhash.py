"""Reference implementation of SimHash and all-pairs near-duplicate grouping."""

from itertools import combinations

import xxhash

from tests.llm.support import split_words


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def groups_by_brute_force(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, fingerprint, min(ids, default=None)
