"""Prefix filtering for an exact similarity join between shingle sets in different connected components.

Two sets can be similar only if most shingles of each also occur in another component. Texts that only
share a passage fail this check, so they are never paired, however many there are. The remaining pairs
must match on one of their rarest shared shingles, at a position that still allows enough overlap (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), and their parity bitmaps must have a
small Hamming distance (Sandes et al., "Bitmap Filter", 2017). None of these filters produces false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from insightmill.llm.arrow_batches import from_bytes, sizes_to_offsets, to_bytes
from insightmill.llm.blocks import (
    Block,
    count_keys_globally,
    group_into_blocks,
    map_blocks,
    materialize_with_size,
    choose_shard_count,
    stored,
)
from insightmill.llm.key_arrays import hashes_to_keys, combine_hashes, unpack
from insightmill.operators.joins import join_many_to_one

_BITMAP_WORDS = 16
_SETS_PER_PIECE = 1_000
_CANDIDATE_SCHEMA = "node bigint, component bigint, size bigint, shared bigint, prefix array<bigint>, bitmap array<bigint>"


def find_candidate_pairs(sets: DataFrame, threshold_pct: int, folder: str) -> DataFrame:
    """Return cross-component `(node, partner)` candidate pairs from `(node, component, shingles)` rows.

    Includes every such pair with a similarity of at least `threshold_pct`. Intermediate tables are written to `folder`.
    """

    def build_block(batch: pa.RecordBatch) -> Block:
        return {
            "sets": to_bytes(batch),
            "key_count": 2 * sum(map(len, _decode_shingle_sets(batch))),
        }

    blocks = stored(
        group_into_blocks(
            sets, "shingles", "sets binary, key_count bigint", build_block
        ),
        f"{folder}/undecided",
    )
    num_shards = choose_shard_count(
        sets.sparkSession, blocks.agg(F.sum("key_count")).first()[0] or 0
    )
    blocks_with_counts = blocks.join(
        count_keys_globally(blocks, num_shards, _shingle_keys, "counts", folder),
        "block",
    )
    candidates = map_blocks(
        blocks_with_counts,
        _CANDIDATE_SCHEMA,
        partial(_build_candidate_prefixes, threshold_pct),
    )
    return _join_on_prefixes(
        materialize_with_size(candidates, folder).rows, threshold_pct, folder
    )


def _decode_shingle_sets(sets: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in sets["shingles"].to_pylist()
    ]


def _shingle_keys(block: Block) -> np.ndarray:
    """Return a key for each shingle, followed by a key for each (shingle, component) pair."""
    sets = from_bytes(block["sets"])
    shingle_sets = _decode_shingle_sets(sets)
    shingles = np.concatenate(shingle_sets)
    components = np.repeat(
        sets["component"].to_numpy().view(np.uint64), list(map(len, shingle_sets))
    )
    return hashes_to_keys(
        np.concatenate([shingles, combine_hashes(shingles, components)])
    )


def _build_candidate_prefixes(threshold_pct: int, block: Block) -> pa.RecordBatch:
    """Return the sets with enough `shared` shingles, each with a `prefix` of the rarest that any match must overlap."""
    sets = from_bytes(block["sets"])
    shingle_sets = _decode_shingle_sets(sets)
    sizes = np.array(list(map(len, shingle_sets)))
    offsets = sizes_to_offsets(sizes)
    global_counts, component_counts = unpack(block["counts"]).reshape(2, -1)
    is_shared = global_counts > component_counts
    shared_counts = np.diff(sizes_to_offsets(is_shared)[offsets])
    slack = (100 * shared_counts - threshold_pct * sizes) // 100
    candidate_indices = np.flatnonzero(slack >= 0)
    prefixes = []
    bitmaps = []
    for i in candidate_indices:
        shingles = shingle_sets[i].view(np.int64)
        set_slice = slice(offsets[i], offsets[i + 1])
        rarest_first = np.argsort(
            global_counts[set_slice][is_shared[set_slice]], kind="stable"
        )
        prefixes.append(shingles[is_shared[set_slice]][rarest_first[: slack[i] + 1]])
        parities = (
            np.bincount(shingles % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS)
            % 2
        )
        bitmaps.append(np.packbits(parities).view(np.int64))
    return pa.record_batch(
        {
            "node": sets["node"].take(candidate_indices),
            "component": sets["component"].take(candidate_indices),
            "size": sizes[candidate_indices],
            "shared": shared_counts[candidate_indices],
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
        }
    )


def _join_on_prefixes(
    candidates: DataFrame, threshold_pct: int, folder: str
) -> DataFrame:
    """Self-join the candidates on their prefix shingles, applying the positional and bitmap filters.

    `reach` is the size of the largest set that could be similar if this shingle is the first match. The smaller
    set of a similar pair has `reach >= size`, so the `lead` side of the join holds only those entries.
    To limit skew, a shingle's largest component is never joined with itself, and hot shingles are salted.
    """
    entries = candidates.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr(
        "* EXCEPT (shared, place)",
        f"{100 + threshold_pct} * (shared - place) div {threshold_pct} - size AS reach",
    )
    joinable_shingles = (
        entries.groupBy("shingle", "component")
        .agg(expr("count(*) AS n"), expr("bool_or(reach >= size) AS leads"))
        .groupBy("shingle")
        .agg(
            expr("count(*) > 1 AND bool_or(leads) AS contested"),
            expr("max(struct(n, component)).component AS largest"),
            expr(f"int(ceil(sum(n) / {_SETS_PER_PIECE})) AS pieces"),
        )
        .where("contested")
    )
    entries = materialize_with_size(
        join_many_to_one(
            entries, materialize_with_size(joinable_shingles, folder), ["shingle"]
        ),
        folder,
    ).rows
    lead_entries = entries.where("reach >= size").selectExpr(
        "shingle",
        "component = largest AS in_largest",
        "pmod(hash(node), pieces) AS piece",
        "struct(*) AS lead",
    )
    probe_entries = entries.selectExpr(
        "*",
        "explode(IF(component = largest, array(false), array(false, true))) AS in_largest",
    )
    probe_entries = probe_entries.selectExpr(
        "*", "explode(sequence(0, pieces - 1)) AS piece"
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(bitmap[{word}] ^ lead.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    matches = probe_entries.join(
        lead_entries, ["shingle", "in_largest", "piece"]
    ).where(
        f"""component <> lead.component AND (lead.size, lead.node) < (size, node)
        AND reach >= lead.size AND lead.reach >= size
        AND {100 + threshold_pct} * ({hamming_distance_sql}) <= {100 - threshold_pct} * (size + lead.size)"""
    )
    return matches.selectExpr("node", "lead.node AS partner").distinct()
