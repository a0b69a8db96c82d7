"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in pairs of nodes. A pair is pruned once its prefixes differ in more bits than
the distance budget allows at that depth; each pair of leaves that survives is a match.

Allowing the full budget at the root would leave thousands of candidate pairs per node. However, if
k differing bits fall into k + 1 blocks, there is a cyclic rotation in which the first j blocks hold
fewer than j of them for every j (Qin and Xiao, "Pigeonring", 2018). We therefore use one trie per
rotation (the `turn` column), whose budget starts at 0 and grows by 1 per block. No match is missed.

Pairs of large nodes are expanded with Spark joins. Pairs of small nodes are traversed to their
leaves within a task, which emits only a spanning forest of the matches it finds.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import bit_length, list_offsets, chunk_rows
from tallymill.operators.joins import join
from tallymill.plans.reuse import saved

BITS = 64
NODE_CAPACITY = 1 << 15
_LEVELS_PER_JOIN = 6
_KEYS_PER_CHUNK = 1 << 16
_PAIRS_PER_CHUNK = 1 << 15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, node_capacity: int = NODE_CAPACITY
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of matching fingerprints.

    Two fingerprints match if they differ in at most `max_distance` bits. The `fingerprint` column
    must be unique. No task collects a node with more than `node_capacity` fingerprints.
    """
    if not 0 <= max_distance < BITS or node_capacity < 1:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and node_capacity positive"
        )
    rotated = (
        _rotate_left(F.col("fingerprint"), start)
        for start in _block_starts(max_distance)
    )
    keys = fingerprints.select(F.posexplode(F.array(*rotated)).alias("turn", "key"))

    # The budget is 0 within the first block, so each node is paired only with itself.
    depth = BITS // (max_distance + 1)
    nodes = _nodes(keys, depth).filter(F.col("size") > 1)
    pairs = nodes.select(
        "turn", F.col("node").alias("a"), F.col("node").alias("b"), "size"
    )
    edge_dfs = []
    while True:
        pairs = saved(pairs, "trie-pairs")
        small_pairs, large_pairs = (
            pairs.filter(f"size {op} {node_capacity}") for op in ("<=", ">")
        )
        node_keys = keys.withColumn("node", _node_prefix(depth))
        edge_dfs.append(
            _find_subtree_edges(small_pairs, node_keys, depth, max_distance)
        )
        if not large_pairs.count():
            return reduce(DataFrame.unionByName, edge_dfs)
        remaining_keys = join(
            node_keys, _explode_pair_nodes(large_pairs), ["turn", "node"], "semi"
        )
        keys = saved(remaining_keys.select("turn", "key"), "trie-keys")
        levels = min(_LEVELS_PER_JOIN, BITS - depth)
        depth += levels
        pairs = _expand_node_pairs(
            large_pairs,
            _nodes(keys, depth),
            levels,
            _compute_distance_budgets(max_distance)[:, depth],
        )


def _block_starts(max_distance: int) -> list[int]:
    return [BITS * block // (max_distance + 1) for block in range(max_distance + 1)]


def _compute_distance_budgets(max_distance: int) -> np.ndarray:
    """Return the Hamming distance allowed between two prefixes, indexed by rotation and depth."""
    starts = np.array(_block_starts(max_distance))
    boundaries = (np.sort((starts - shift) % BITS)[1:] for shift in starts)
    return np.array(
        [np.searchsorted(offsets, np.arange(BITS + 1)) for offsets in boundaries]
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, -bits % BITS))


def _node_prefix(depth: int) -> Column:
    """Return the leading `depth` bits of `key`, which identify its trie node at that depth."""
    return F.shiftrightunsigned("key", BITS - depth)


def _nodes(keys: DataFrame, depth: int) -> DataFrame:
    return keys.groupBy("turn", _node_prefix(depth).alias("node")).agg(
        F.count("*").alias("size")
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    node = F.explode(F.array_distinct(F.array("a", "b"))).alias("node")
    return pairs.select("turn", "a", "b", node)


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, levels: int, budgets: np.ndarray
) -> DataFrame:
    """Expand `pairs` by `levels` levels, keeping pairs of `nodes` within each rotation's budget."""
    for side in "ab":
        children = nodes.select(
            "turn",
            F.shiftrightunsigned("node", levels).alias(side),
            F.struct("node", "size").alias(f"below_{side}"),
        )
        pairs = pairs.join(children, ["turn", side])
    a = F.col("below_a.node")
    b = F.col("below_b.node")
    is_canonical = (F.col("a") != F.col("b")) | (a <= b)
    in_budget = F.bit_count(a.bitwiseXOR(b)) <= F.lit(budgets.tolist())[F.col("turn")]
    size = F.greatest("below_a.size", "below_b.size").alias("size")
    return pairs.filter(is_canonical & in_budget).select(
        "turn", a.alias("a"), b.alias("b"), size
    )


def _find_subtree_edges(
    pairs: DataFrame, node_keys: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Return spanning edges for the matches in the subtrees of small node pairs."""
    members = join(node_keys, _explode_pair_nodes(pairs), ["turn", "node"])
    keys_by_pair = members.groupBy("turn", "a", "b").agg(
        F.collect_list("key").alias("keys")
    )
    find_edges = partial(_find_edges_in_batches, depth=depth, max_distance=max_distance)
    return keys_by_pair.mapInArrow(find_edges, "a bigint, b bigint")


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    budgets = _compute_distance_budgets(max_distance)
    for batch in batches:
        for rotation, start in enumerate(_block_starts(max_distance)):
            pairs = batch.filter(batch["turn"].to_numpy() == rotation)
            for chunk in chunk_rows(list_offsets(pairs["keys"]), _KEYS_PER_CHUNK):
                endpoints = _build_spanning_forest(
                    pairs[chunk], depth, budgets[rotation]
                )
                unrotated = (endpoints >> start) | (endpoints << (-start % BITS))
                yield pa.record_batch(list(unrotated.view(np.int64)), names=["a", "b"])


def _build_spanning_forest(
    pairs: pa.RecordBatch, depth: int, budgets: np.ndarray
) -> np.ndarray:
    """Return the endpoint keys of each edge in a spanning forest of the matches under `pairs`."""
    keys = np.sort(pairs["keys"].flatten().unique().to_numpy().view(np.uint64))
    bounds = [
        np.searchsorted(
            keys >> (BITS - depth), pairs[node_col].to_numpy().view(np.uint64), side
        )
        for node_col in "ab"
        for side in ("left", "right")
    ]
    roots = _find_component_roots(keys, np.array(bounds), budgets)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    return keys[np.array([roots[non_roots], non_roots])]


def _find_component_roots(
    keys: np.ndarray, pairs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each key's component, using the matches under `pairs`.

    A node is a range of the sorted `keys`; its depth is the common prefix length of its first and
    last key. Each column of `pairs` holds the start and stop of one node, then those of the other.
    Pairs whose keys are already connected are skipped to avoid listing all edges of dense clusters.
    """
    masks = np.array(
        [(1 << BITS) - (1 << (BITS - depth)) for depth in range(BITS + 1)], np.uint64
    )
    roots = run_ids = np.arange(len(keys))
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_CHUNK:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        firsts, lasts = pairs[::2], pairs[1::2] - 1
        depths = BITS - bit_length(keys[firsts] ^ keys[lasts])
        depth = depths.min(axis=0)
        distances = np.bitwise_count((keys[firsts[0]] ^ keys[firsts[1]]) & masks[depth])
        unconnected = (run_ids[firsts] != run_ids[lasts]).any(axis=0) | np.not_equal(
            *roots[firsts]
        )
        is_candidate = unconnected & (distances <= budgets[depth])

        if (is_match := is_candidate & (depth == BITS)).any():
            roots = _merged(roots, firsts[:, is_match])
            run_ids = np.cumsum(np.diff(roots, prepend=-1) != 0)
        if (needs_split := is_candidate & (depth < BITS)).any():
            # Put the shallower node first, since it is the one to split.
            pairs = np.where(depths[0] <= depths[1], pairs, pairs[[2, 3, 0, 1]])[
                :, needs_split
            ]
            split_points = np.searchsorted(
                keys, keys[pairs[1] - 1] & masks[depth[needs_split] + 1]
            )
            stack.append(_split_node_pairs(pairs, split_points))
    return roots


def _split_node_pairs(pairs: np.ndarray, split_at: np.ndarray) -> np.ndarray:
    """Split the first node of each pair at `split_at` and return the resulting child pairs."""
    left = np.array([pairs[0], split_at])
    right = np.array([split_at, pairs[1]])
    other = pairs[2:]
    is_self_pair = pairs[0] == pairs[2]
    return np.hstack(
        [
            np.vstack([left, np.where(is_self_pair, left, other)]),
            np.vstack([right, np.where(is_self_pair, right, other)]),
            np.vstack([left, right])[:, is_self_pair],
        ]
    )


def _merged(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components joined by `edges` and return each key's updated root."""
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
