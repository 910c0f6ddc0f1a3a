"""Link similar members within groups of any size without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size. A task compares the members of one or
two blocks (a tile) and returns a spanning forest. The first pass compares every block with the
group's leading block, which takes linear work. All members that reach the leading block's largest
component (the core) are then known to be connected. Only the remaining unmatched members are
compared with all other blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from tripworks.llm.frames import broadcast_if_small, add_package_to_worker_path
from tripworks.operators.combine import join_aggregate
from tripworks.sources import scratch

BLOCK_BYTES = 2 << 20

# Takes a member index and candidate indices, and returns a mask of the similar candidates.
type Similar = Callable[[int, np.ndarray], np.ndarray]

# Minimum size counted per member, which bounds the number of members in a block. The size is also
# capped at half a block, so that a few huge members don't create many empty blocks.
_MIN_MEMBER_BYTES = 2 << 10


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    make_comparator: Callable[[pa.Array], Similar],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (`source`, `target`) edges spanning the components of each group's similarity graph.

    `members` has `group`, `node` and `bytes`, the size of the node's entry in the (`node`,
    `payload`) table. `make_comparator` builds a similarity predicate for an array of payloads.
    """
    clamped_bytes = least(
        greatest("bytes", lit(_MIN_MEMBER_BYTES)), lit(block_bytes // 2)
    )
    assigned = scratch.materialize(
        _assign_blocks(
            members.withColumn("bytes", clamped_bytes), ["group"], block_bytes
        )
    )
    is_leading = col("block") == 0
    later_blocks = sequence(least(lit(1), col("blocks") - 1), col("blocks") - 1)
    tiles = when(is_leading, later_blocks).otherwise(array("block"))
    matches = scratch.materialize(
        _shuffle_and_connect_tiles(
            assigned, tiles, is_leading, lit(False), payloads, make_comparator
        )
    )
    edges = matches.select("node", "root")

    core = matches.filter("in_core").select("group", "node", "in_core").distinct()
    pending = assigned.filter((col("blocks") > 2) & ~is_leading).drop("block", "blocks")
    if not pending.isEmpty():
        pending = scratch.materialize(
            pending.join(core, ["group", "node"], "left").fillna(False)
        )
        edges = edges.union(
            _link_unmatched_members(pending, payloads, make_comparator, block_bytes)
        )
    return edges.filter("node != root").toDF("source", "target")


def _assign_blocks(members: DataFrame, keys: list[str], block_bytes: int) -> DataFrame:
    """Add the number of `blocks` needed per key and each member's hash-assigned `block`."""
    n_blocks = ceil(F.sum("bytes") / block_bytes).cast("int").alias("blocks")
    with_counts = join_aggregate(members, members.groupBy(*keys).agg(n_blocks), keys)
    return with_counts.withColumn("block", pmod(F.hash("node", *keys), col("blocks")))


def _link_unmatched_members(
    members: DataFrame,
    payloads: DataFrame,
    make_comparator: Callable[[pa.Array], Similar],
    block_bytes: int,
) -> DataFrame:
    """Compare each non-core block (numbered first) with every other block in its group."""
    assigned = _assign_blocks(members, ["group", "in_core"], block_bytes)
    block_counts = assigned.groupBy("group").agg(
        expr("max(IF(in_core, 0, blocks)) AS strays"),
        expr("max(IF(in_core, blocks, 1)) AS cores"),
    )
    renumbered = join_aggregate(
        assigned, block_counts.filter("strays > 0"), ["group"]
    ).withColumn("block", expr("IF(in_core, strays + block, block)"))
    tiles = expr("""transform(
        array_remove(sequence(0, IF(in_core, strays, strays + cores) - 1), block),
        other -> struct(least(block, other), greatest(block, other)))""")
    matches = _shuffle_and_connect_tiles(
        renumbered, tiles, lit(False), col("in_core"), payloads, make_comparator
    )
    return matches.select("node", "root")


def _shuffle_and_connect_tiles(
    members: DataFrame,
    tiles: Column,
    is_leading: Column,
    is_known_core: Column,
    payloads: DataFrame,
    make_comparator: Callable[[pa.Array], Similar],
) -> DataFrame:
    """Shuffle members and their payloads by tile, and find each tile's connected components."""

    def connect_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _connect_tiles(batch, make_comparator)

    add_package_to_worker_path(members.sparkSession)
    tile_assignments = members.select(
        "group",
        explode(tiles).alias("tile"),
        "node",
        is_leading.alias("is_leading"),
        is_known_core.alias("is_known_core"),
    )
    member_struct = struct("node", "is_leading", "is_known_core", "payload")
    return (
        payloads.join(broadcast_if_small(tile_assignments), "node")
        .groupBy("group", "tile")
        .agg(sort_array(collect_set(member_struct)).alias("seats"))
        .drop("tile")
        .mapInArrow(connect_tiles, "group long, node long, root long, in_core boolean")
    )


def _connect_tiles(
    tiles: pa.RecordBatch, make_comparator: Callable[[pa.Array], Similar]
) -> pa.RecordBatch:
    """Assign component roots within each tile, omitting members already known to be in the core."""
    *fields, payloads = tiles["seats"].flatten().flatten()
    nodes, is_leading, is_known_core = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    sizes = tiles["seats"].value_lengths().to_numpy()
    roots = nodes.copy()
    in_core = np.zeros(len(nodes), bool)
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
        tile = slice(end - size, end)
        comparator = make_comparator(payloads[tile])
        core = np.flatnonzero(is_known_core[tile])
        leading_indices = np.flatnonzero(is_leading[tile])
        if 0 < len(leading_indices) < size:
            labels = flood_fill(leading_indices, core, comparator, size)[
                leading_indices
            ]
            core = leading_indices[labels == np.bincount(labels).argmax()]
        labels = flood_fill(np.delete(np.arange(size), core), core, comparator, size)
        roots[tile] = nodes[tile][labels]
        in_core[tile] = len(core) and labels == core[0]
    groups = np.repeat(tiles["group"].to_numpy(), sizes)
    columns = {"group": groups, "node": nodes, "root": roots, "in_core": in_core}
    return pa.record_batch(columns).filter(
        ~is_known_core & (in_core | (roots != nodes))
    )


def flood_fill(
    unvisited: np.ndarray, core: np.ndarray, comparator: Similar, size: int
) -> np.ndarray:
    """Label connected components, starting from a `core` that is known to be connected.

    Each member is compared only with unvisited members.
    """
    labels = np.arange(size)
    labels[core] = core[:1]
    frontier = core.tolist()
    while len(unvisited) > (not frontier):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        member = frontier.pop()
        is_similar = comparator(member, unvisited)
        if is_similar.any():
            labels[unvisited[is_similar]] = labels[member]
            frontier += unvisited[is_similar].tolist()
            unvisited = unvisited[~is_similar]
    return labels
