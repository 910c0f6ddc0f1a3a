"""Near-duplicate vector detection using the epsilon grid order join of Böhm et al. (2001).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, epsilon. Vectors
are sorted by their cell in an epsilon-wide grid over the top principal components. Two intervals of
that sequence are joined by splitting them recursively and pruning pairs whose bounding boxes are
more than epsilon apart. Projection never increases a distance, so pruning loses no matches.

Spark runs the recursion down to block pairs, and a task continues it within each pair. The task
receives only the vectors of either block that lie within epsilon of the other's bounding box.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tripworks.functions.macro import let
from tripworks.llm.frames import column, add_package_to_worker_path
from tripworks.llm.texts import to_list_array, concat_ranges
from tripworks.operators.combine import join_aggregate
from tripworks.operators.components import connected_components
from tripworks.sources import scratch

_FAN_OUT = 16
_LEAF_ROWS = 256
_ROUNDING_TOLERANCE = 1e-7
# PCA uses at most this many leading coordinates, which bounds the size of the covariance matrix.
_MAX_AXIS_LENGTH = 1024


@dataclass(frozen=True)
class GridJoin:
    """Similarity threshold and block limits. Long vectors reduce a block below `block_rows`."""

    min_cosine: float = 0.98
    dimensions: int = 12
    block_rows: int = 4096
    block_bytes: int = 8 << 20

    @property
    def epsilon(self) -> float:
        """The maximum Euclidean distance between matching unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_TOLERANCE


def similar_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    join: GridJoin = GridJoin(),
) -> DataFrame:
    """Return each row's integer id, `n_links` and `component_id` (its component's minimum id).

    Vectors are compared only if they have the same length and, if `label_column` is set, the same
    label. A row has no links if its id, label or vector is null, or if its vector is zero or has a
    null or non-finite element. Duplicate rows count as separate vectors linked to each other, and
    rows with the same id belong to the same component. Other columns are ignored.
    """
    add_package_to_worker_path(vectors.sparkSession)
    rows = vectors.select(
        column(id_column).cast("long").alias("node"),
        column(vector_column).cast("array<double>").alias("vector"),
        (column(label_column) if label_column else lit(0)).alias("label"),
    )
    is_valid = expr(
        """node IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    )
    hash_key = struct(
        *(xxhash64(lit(salt), "label", "vector").alias(salt) for salt in "ab")
    )
    keyed = rows.withColumn("key", when(is_valid, hash_key))
    space = xxhash64("label", size("vector")).alias("space")
    points = scratch.materialize(
        keyed.dropna(subset="key")
        .groupBy("key", space, "vector")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
        .withColumn("vector", _l2_normalize("vector"))
    )
    matches = scratch.materialize(_join_blocks(_with_grid_order(points, join), join))

    link_counts = matches.select("key", "links").union(
        points.select("key", col("copies") - 1)
    )
    degrees = link_counts.groupBy("key").agg(F.sum("links").alias("n_links"))
    representatives = degrees.join(
        points.select("key", col("node").alias("root")), "key"
    )
    members = keyed.select("key", "node")
    member_degrees = scratch.materialize(
        join_aggregate(members, representatives, ["key"], "left")
    )
    edges = matches.select("node", "root").union(member_degrees.select("node", "root"))
    roots = connected_components(edges.toDF("source", "target"))
    clustered = member_degrees.drop("root").join(roots, "node", "left")
    return clustered.select(
        col("node").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("root", "node").alias("component_id"),
    )


def _l2_normalize(vector: str) -> Column:
    """L2-normalize a vector, first dividing by its maximum absolute value to avoid overflow."""
    norm = "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))"
    normalized = let.sql("norm", norm, "transform(scaled, x -> x / norm)")
    scaled = let.sql("scaled", f"transform({vector}, x -> x / largest)", normalized)
    return let(
        "largest", f"greatest(array_max({vector}), -array_min({vector}))", scaled
    )


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width))
    values = vectors.flatten().to_numpy()[
        concat_ranges(np.cumsum(lengths) - lengths, clipped_lengths)
    ]
    matrix[np.arange(width) < clipped_lengths[:, None]] = values
    return matrix


def _principal_axes(points: DataFrame, width: int, n_components: int) -> np.ndarray:
    """Return the top principal components of all points as orthonormal columns."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.column_stack(
                [_as_matrix(batch["vector"], width), np.ones(len(batch))]
            )
            sums += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums = points.select("vector").mapInArrow(
        sum_moments, "cell long, sum double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.bincount(
        cells["cell"].to_numpy(), cells["sum"].to_numpy(), (width + 1) ** 2
    )
    means = sums.reshape(width + 1, width + 1) / max(sums[-1], 1)
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_components]


def _with_grid_order(points: DataFrame, join: GridJoin) -> DataFrame:
    """Add each point's PCA projection (`place`), grid order `rank` and `block` id."""
    max_length = points.agg(F.max(size("vector"))).first()[0] or 1
    width = min(max(max_length, join.dimensions), _MAX_AXIS_LENGTH)
    axes = _principal_axes(points, width, join.dimensions)

    def project(vectors: pa.Array) -> pa.Array:
        projections = _as_matrix(vectors, width) @ axes
        return to_list_array(
            projections.ravel(), np.full(len(vectors), join.dimensions)
        )

    sort_keys = ("space", transform("place", lambda x: floor(x / join.epsilon)), "key")
    ranked = scratch.materialize(
        points.withColumn("place", arrow_udf(project, "array<double>")("vector"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("rank", monotonically_increasing_id())
    )
    block_rows = max(min(join.block_rows, join.block_bytes // (8 * max_length)), 1)
    # `rank` stores the partition id in its upper bits and the row offset in its lower 33 bits.
    local_block = expr(f"rank % {1 << 33} DIV {block_rows}")
    stride = (ranked.agg(F.max(local_block)).first()[0] or 0) + 1
    return ranked.withColumn("block", shiftright("rank", 33) * stride + local_block)


def _block_bounding_boxes(points: DataFrame, join: GridJoin) -> DataFrame:
    """Compute the min and max of `space` and of each projected coordinate per `block`."""
    axes = {"space": col("space")} | {
        str(k): col("place")[k] for k in range(join.dimensions)
    }
    return scratch.materialize(
        points.groupBy("block").agg(
            *(F.min(value).alias(f"low_{axis}") for axis, value in axes.items()),
            *(F.max(value).alias(f"high_{axis}") for axis, value in axes.items()),
        )
    )


def _candidate_block_pairs(blocks: DataFrame, join: GridJoin) -> DataFrame:
    """Find candidate (`left`, `right`) block pairs by splitting and pruning level by level."""
    axes = ["space", *range(join.dimensions)]
    bounding_box = struct(
        *(F.min(f"low_{axis}").alias(f"low_{axis}") for axis in axes),
        *(F.max(f"high_{axis}").alias(f"high_{axis}") for axis in axes),
    )
    squared_dist = " + ".join(
        f"pow(greatest(one.low_{k} - other.high_{k}, other.low_{k} - one.high_{k}, 0), 2)"
        for k in range(join.dimensions)
    )
    is_candidate = (
        f"other.low_space <= one.high_space AND {squared_dist} <= {join.epsilon**2}D"
    )

    max_block = blocks.agg(F.max("block")).first()[0] or 0
    interval_size = 1
    while interval_size <= max_block:
        interval_size *= _FAN_OUT
    root_interval = expr(f"block DIV {interval_size}")
    pairs = blocks.select(
        root_interval.alias("left"), root_interval.alias("right")
    ).distinct()
    while interval_size := interval_size // _FAN_OUT:
        intervals = blocks.groupBy(expr(f"block DIV {interval_size} AS part")).agg(
            bounding_box.alias("box")
        )
        intervals = intervals.select(expr(f"part DIV {_FAN_OUT}"), "part", "box")
        pairs = (
            pairs.join(intervals.toDF("left", "left_part", "one"), "left")
            .join(intervals.toDF("right", "right_part", "other"), "right")
            .filter(f"left_part <= right_part AND {is_candidate}")
            .selectExpr("left_part AS left", "right_part AS right")
        )
    return scratch.materialize(pairs)


def replicate_to_block_pairs(points: DataFrame, join: GridJoin) -> DataFrame:
    """Replicate each point to the (`left`, `right`) pairs of its `block` where it may match.

    Bounding boxes often touch in sparse regions, so each point's `space` and `place` are checked
    against the other block's bounding box before the shuffle.
    """
    boxes = _block_bounding_boxes(points, join)
    neighbor_boxes = (
        _candidate_block_pairs(boxes, join)
        .selectExpr("*", "explode(array_distinct(array(left, right))) AS block")
        .selectExpr("*", "left + right - block AS other")
        .join(boxes.withColumnRenamed("block", "other"), "other")
    )
    squared_dist = " + ".join(
        f"pow(greatest(low_{k} - place[{k}], place[{k}] - high_{k}, 0), 2)"
        for k in range(join.dimensions)
    )
    is_candidate = f"space BETWEEN low_space AND high_space AND {squared_dist} <= {join.epsilon**2}D"
    return (
        points.join(neighbor_boxes, "block")
        .filter(is_candidate)
        .select("left", "right", *points.columns)
    )


def _join_blocks(points: DataFrame, join: GridJoin) -> DataFrame:
    """Return each matched point's link count and component root per candidate block pair."""
    return (
        replicate_to_block_pairs(points, join)
        .groupBy("left", "right")
        .applyInArrow(
            lambda pair: _join_pair(pair, join),
            "key struct<a: long, b: long>, node long, links long, root long",
        )
    )


def _join_pair(pair: pa.Table, join: GridJoin) -> pa.Table:
    pair = pair.sort_by("rank")
    vector_array = pair["vector"].combine_chunks()
    vectors = _as_matrix(
        vector_array, pc.max(pc.list_value_length(vector_array)).as_py()
    )
    projections = _as_matrix(pair["place"].combine_chunks(), join.dimensions)
    spaces, copies, block = (
        pair[name].to_numpy() for name in ("space", "copies", "block")
    )
    left_block = slice(0, np.searchsorted(block, pair["left"][0].as_py(), "right"))
    right_block = slice(np.searchsorted(block, pair["right"][0].as_py()), len(block))

    link_counts = np.zeros(len(pair), np.int64)
    roots = indices = np.arange(len(pair))
    for left, right in candidate_interval_pairs(
        spaces, projections, left_block, right_block, join.epsilon
    ):
        is_match = vectors[left] @ vectors[right].T >= join.min_cosine
        is_match &= (spaces[left, None] == spaces[right]) & (
            indices[left, None] < indices[right]
        )
        if is_match.any():
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            new_edges = np.argwhere(is_match & (roots[left, None] != roots[right]))
            roots = _merge_components(roots, (new_edges + (left.start, right.start)).T)
    columns = {"key": pair["key"], "node": pair["node"], "links": link_counts}
    return pa.table({**columns, "root": pair["node"].take(roots)}).filter(
        link_counts > 0
    )


def candidate_interval_pairs(
    spaces: np.ndarray,
    projections: np.ndarray,
    left: slice,
    right: slice,
    epsilon: float,
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals of a sorted sequence into leaf-sized candidate pairs."""
    lhs, rhs = projections[left], projections[right]
    if not (len(lhs) and len(rhs)):
        return
    if left.start >= right.stop or spaces[left.stop - 1] < spaces[right.start]:
        return
    gaps = np.maximum(lhs.min(0) - rhs.max(0), rhs.min(0) - lhs.max(0)).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(lhs), len(rhs)) <= _LEAF_ROWS:
        yield left, right
        return
    for left_part in _bisect_interval(left):
        for right_part in _bisect_interval(right):
            yield from candidate_interval_pairs(
                spaces, projections, left_part, right_part, epsilon
            )


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply union-find to `edges` and return the minimum index in each point's component."""
    while (is_unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = edges[:, is_unmerged]
        np.minimum.at(roots, roots[edges].max(0), roots[edges].min(0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
