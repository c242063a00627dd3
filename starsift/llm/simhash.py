"""Near-duplicate detection with SimHash and the pigeonring filter of Qin and Xiao (VLDB 2018).

Each fingerprint is split into a ring of ``m`` segments. If two fingerprints are within Hamming distance ``d``, some
segment starts a chain whose first ``n`` segments differ in at most ``n * d / m`` bits, for every ``n``. With
``m = 2 * d + 1`` the first two segments must match exactly, so they form the bucket key. Within a bucket, each longer
prefix of the chain prunes the remaining candidate pairs, and the complete ring is the full Hamming distance check.

Fingerprints are deduplicated first. Members of an oversized bucket share its key bits, so the same filter is applied
recursively to their remaining bits. There are no false negatives, and tasks emit only edges needed for connectivity.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import to_utf8_bytes, iter_chunks, slice_by_size
from starsift.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from starsift.llm.documents import select_keyed_texts, exclude_documents
from starsift.plans.joins import join_skewed
from starsift.plans.reuse import materialize, materialize_steps
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SEED = 42

_SHINGLE_BATCH_SIZE = 65_535
_MEMBER_BATCH_SIZE = 32_768


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep, unchanged, rows with a null id or the smallest id in their group (see ``find_near_duplicate_groups``)."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    # Materialize just the ids for accurate size statistics, so texts are shuffled only if the ids can't be broadcast.
    return exclude_documents(
        docs, materialize(groups.filter("doc_id > component_id").select("doc_id"))
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts that are null or have no
    words get fingerprint 0 and therefore form one group. Rows with a null id and all other columns are dropped.
    """
    return materialize_steps(
        docs.sparkSession,
        lambda: group_fingerprints(
            materialize(fingerprints(docs, shingle_words)), max_distance
        ),
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the 64-bit SimHash of the full text per ``doc_id``, taking the minimum if an id has multiple texts.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or all words if the text is shorter. A bit is
    set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least 1 word, got {shingle_words}")

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield pa.array(
                np.concatenate(
                    [
                        _compute_simhash(text, shingle_words)
                        for text in to_utf8_bytes(chunk)
                    ]
                )
            )

    hashed_docs = select_keyed_texts(docs).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    return hashed_docs.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))


def group_fingerprints(
    hashed_docs: DataFrame, max_distance: int = 2, bucket_rows: int = 1024
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of unique ``doc_id`` values and their ``fingerprint``.

    The input is scanned twice. Buckets with more than ``bucket_rows`` fingerprints are split further, which does not
    affect the result.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"max_distance must be between 0 and 7, got {max_distance}")
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("count")
        )
    )
    components = connected_components(
        _find_similarity_edges(nodes.drop("count"), max_distance, bucket_rows)
    )
    labels = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(target, node) AS component_id"
    )
    labelled = join_skewed(
        hashed_docs, labels, ["fingerprint"], "inner", salt_by=["doc_id"], counts=nodes
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")


class _Chain(NamedTuple):
    """A pigeonring chain: the bucket key's bitmask, and a (bitmask, distance threshold) pair per longer prefix."""

    key_bits: int
    checks: tuple[tuple[int, int], ...]


def _build_chains(fixed_bits: int, max_distance: int) -> list[_Chain]:
    """Split the bits outside ``fixed_bits`` into a ring of segments and build one chain per starting segment.

    Masks are signed to match Spark's ``bigint``.
    """
    n_segments = 2 * max_distance + 1
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not fixed_bits & bit
    ]
    segments = [
        sum(
            free_bits[
                len(free_bits)
                * n
                // n_segments : len(free_bits)
                * (n + 1)
                // n_segments
            ]
        )
        for n in range(n_segments)
    ]
    chains = []
    for start in range(n_segments):
        masks = accumulate(segments[start:] + segments[:start])
        checks = [
            (mask, length * max_distance // n_segments)
            for length, mask in enumerate(masks, 1)
        ]
        exact_masks = [mask for mask, threshold in checks if threshold == 0]
        chains.append(
            _Chain(fixed_bits | exact_masks[-1], tuple(checks[len(exact_masks) :]))
        )
    return chains


def _find_similarity_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs of distinct fingerprints within ``max_distance``."""
    # A bucket above this size has at least one free bit per segment, so each split fixes more bits and the loop ends.
    max_bucket_size = max(bucket_rows, 2 ** (2 * max_distance + 1))
    bucket_key = ["chain", "key"]
    chains, parents, leaf_members = [_Chain(0, ())], [0], []
    pending = nodes.withColumn("parent", F.lit(0))
    while parents:
        child_chains = {parent: [] for parent in parents}
        for parent in parents:
            for chain in _build_chains(chains[parent].key_bits, max_distance):
                child_chains[parent].append(
                    {"chain": len(chains), "bits": chain.key_bits}
                )
                chains.append(chain)
        chains_by_parent = F.from_json(
            F.lit(json.dumps(child_chains)),
            "map<string, array<struct<chain: int, bits: bigint>>>",
        )
        exploded = pending.select(
            "fingerprint",
            "node",
            F.inline(chains_by_parent[F.col("parent").cast("string")]),
        )
        members = exploded.selectExpr(
            "chain", "fingerprint & bits AS key", "fingerprint", "node"
        )
        oversized = materialize(
            members.groupBy(*bucket_key)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        parents = oversized.agg(F.collect_set("chain")).first()[0]
        if parents:
            flagged = materialize(
                join_skewed(
                    members,
                    oversized,
                    bucket_key,
                    "left",
                    salt_by=["node"],
                    counts=oversized,
                )
            )
            members = flagged.filter("count IS NULL").drop("count")
            pending = flagged.filter("count IS NOT NULL").selectExpr(
                "fingerprint", "node", "chain AS parent"
            )
        leaf_members.append(members)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            ):
                chain_ids, member_lists = (
                    batch["chain"][row_slice].to_numpy(),
                    batch["members"][row_slice],
                )
                pairs = [
                    _find_close_pairs(
                        member_lists.filter(chain_ids == chain_id), chains[chain_id]
                    )
                    for chain_id in np.unique(chain_ids)
                ]
                yield build_star_edges(*np.hstack(pairs))

    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    buckets = (
        reduce(DataFrame.unionByName, leaf_members).groupBy(*bucket_key).agg(members)
    )
    return (
        buckets.filter("size(members) > 1")
        .select("chain", "members")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )


def _find_close_pairs(buckets: pa.ListArray, chain: _Chain) -> np.ndarray:
    """Return the node pairs within each bucket that pass all of the chain's checks.

    Each iteration compares every member with the one ``offset`` positions later in the same bucket.
    """
    members = buckets.flatten()
    sizes = buckets.value_lengths().to_numpy()
    hashes = members.field("fingerprint").to_numpy()
    nodes = members.field("node").to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    active, pairs = np.arange(len(members)), []
    for offset in range(1, sizes.max()):
        candidates = active = active[active + offset < bucket_ends[active]]
        for mask, threshold in chain.checks:
            diff_bits = (hashes[candidates] ^ hashes[candidates + offset]) & mask
            candidates = candidates[
                np.bitwise_count(diff_bits.view(np.uint64)) <= threshold
            ]
        pairs.append(np.stack([nodes[candidates], nodes[candidates + offset]]))
    return np.hstack(pairs)
