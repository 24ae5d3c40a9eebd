"""Candidate generation using an inverted prefix index, which finds family pairs that may contain similar sets.

Postings refer to families rather than documents and are deduplicated before the shuffle, so a large group of
duplicates adds few entries. Each posting list is divided into blocks by set size and sorted by position. Once an
entry's position is too late to reach the required overlap, so are all that follow, and the rest of the block is
skipped. Posting lists that are still too long for one task are split into tiles before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import split_batches, concat_ranges, chunk_by_size
from grantloom.llm.jaccard.crowds import Crowds
from grantloom.llm.jaccard.shingles import ShingleOrder, compute_shingle_sets

# A posting list is keyed by its bucket and 32 more bits of the shingle. Key collisions only add candidates.
POSTING_DTYPE = np.dtype(
    [
        ("token", "<u4"),
        ("position", "<i4"),
        ("size", "<i4"),
        ("family", "<i8"),
        ("side", "i1"),
    ]
)

_POSTINGS_PER_BUCKET = 250_000
_PROBES_PER_BATCH = 500_000


def find_candidate_family_pairs(
    texts: DataFrame, order: ShingleOrder, hot_shingles: Crowds, total_shingles: int
) -> DataFrame:
    """Return the distinct (`family`, `other`) pairs, with `family` < `other`, that the index cannot rule out."""
    expected_postings = total_shingles * (100 - order.percent) // 100
    num_buckets = max(
        expected_postings // _POSTINGS_PER_BUCKET,
        16 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets += hot_shingles.tiles

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            sets = [
                shingles
                for shingles in compute_shingle_sets(chunk["text"], order.width)
                if len(shingles)
            ]
            if sets:
                yield pack_postings(sets, order, hot_shingles, num_buckets)

    def probe_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = np.empty(0, POSTING_DTYPE)
        for batch in batches:
            batch_postings = np.frombuffer(
                b"".join(batch["postings"].to_pylist()), POSTING_DTYPE
            )
            postings = np.concatenate([postings, batch_postings])
            postings = postings[_first_position_mask(postings, postings["token"])]
        for left, right in probe(postings, order.percent):
            family, other = np.sort([left["family"], right["family"]], axis=0)
            required_hits = order.required_hits(right["size"].astype(np.int64))
            hits = pa.table({"family": family, "other": other, "needed": required_hits})
            hits_by_pair = hits.filter(
                (family != other) & (left["side"] * right["side"] <= 0)
            ).group_by(["family", "other"])
            yield from hits_by_pair.aggregate(
                [("needed", "min"), ([], "count_all")]
            ).to_batches()

    return (
        texts.select("text")
        .mapInArrow(build_postings, "bucket bigint, postings binary")
        .groupBy("bucket")
        .applyInArrow(
            probe_bucket,
            "family bigint, other bigint, needed_min bigint, count_all bigint",
        )
        .groupBy("family", "other")
        .agg((F.sum("count_all") >= F.min("needed_min")).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def probe(
    postings: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Probe each posting's list for sets no larger than its own, and yield the matched posting pairs in batches."""
    entries = postings[_duplicate_indices(postings["token"])]
    if not len(entries):
        return
    entries = entries[
        np.lexsort((entries["position"], entries["size"], entries["token"]))
    ]
    size = entries["size"].astype(np.int64)
    position = entries["position"].astype(np.int64)
    list_keys = entries["token"].astype(np.int64) << 31
    block_keys, block_starts, block_ids = np.unique(
        list_keys + size, return_index=True, return_inverse=True
    )
    position_keys = (block_ids << 31) + position

    min_size = -(-percent * size // 100)
    max_size = np.clip((size - position) * (100 + percent) // percent - size, 0, size)
    first_blocks = np.searchsorted(block_keys, list_keys + min_size)
    for probe_idx, block in _expand_ranges(
        first_blocks, np.searchsorted(block_keys, list_keys + max_size, "right")
    ):
        candidate_size = size[block_starts[block]]
        min_overlap = -(
            -percent * (size[probe_idx] + candidate_size) // (100 + percent)
        )
        scan_ends = np.searchsorted(
            position_keys, (block << 31) + candidate_size - min_overlap, "right"
        )
        for scan_idx, match_idx in _expand_ranges(block_starts[block], scan_ends):
            yield entries[probe_idx[scan_idx]], entries[match_idx]


def pack_postings(
    sets: list[np.ndarray], order: ShingleOrder, hot_shingles: Crowds, num_buckets: int
) -> pa.RecordBatch:
    """Build the `postings` for the prefixes of `sets`, packed into one binary value per `bucket`."""
    prefixes, family_indices = zip(*map(order.prefix, sets))
    lengths = np.array([len(prefix) for prefix in prefixes])
    sizes = np.array([len(shingles) for shingles in sets])
    postings = np.empty(lengths.sum(), POSTING_DTYPE)
    # Shift each position back to where the first hit would be if this posting were the last required hit.
    postings["position"] = np.maximum(
        concat_ranges(1 - order.required_hits(sizes), lengths), 0
    )
    postings["size"] = np.repeat(sizes, lengths)
    postings["family"] = families = np.repeat(
        [prefix[idx] for prefix, idx in zip(prefixes, family_indices)], lengths
    )
    source_idx, list_keys, sides = hot_shingles.cut(np.concatenate(prefixes), families)
    postings = postings[source_idx]
    postings["side"], (postings["token"], bucket) = sides, np.divmod(
        list_keys, num_buckets
    )
    keep_idx = np.flatnonzero(_first_position_mask(postings, list_keys))
    keep_idx = keep_idx[np.argsort(bucket[keep_idx], kind="stable")]
    bucket_ids, starts = np.unique(bucket[keep_idx], return_index=True)
    packed = [chunk.tobytes() for chunk in np.split(postings[keep_idx], starts[1:])]
    return pa.record_batch({"bucket": bucket_ids, "postings": packed})


def _first_position_mask(postings: np.ndarray, list_keys: np.ndarray) -> np.ndarray:
    """Return a mask that deduplicates postings by list key, family and size, keeping the lowest position."""
    dup_idx = _duplicate_indices(list_keys)
    sort_keys = np.stack(
        [
            postings["position"][dup_idx],
            postings["size"][dup_idx],
            postings["family"][dup_idx],
            list_keys[dup_idx],
        ]
    )
    sort_idx = np.lexsort(sort_keys)
    mask = np.ones(len(postings), bool)
    mask[dup_idx[sort_idx[1:]]] = np.diff(sort_keys[1:, sort_idx]).any(axis=0)
    return mask


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    sort_idx = np.argsort(values)
    equals_next = np.diff(values[sort_idx]) == 0
    return sort_idx[np.append(equals_next, False) | np.append(False, equals_next)]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the half-open ranges into arrays of (range index, value), yielded in batches of bounded size."""
    counts = np.maximum(ends - starts, 0)
    for first, last in chunk_by_size(counts, _PROBES_PER_BATCH):
        yield np.repeat(np.arange(first, last), counts[first:last]), concat_ranges(
            starts[first:last], counts[first:last]
        )
