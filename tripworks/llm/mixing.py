"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as its target allows. To fill the remainder,
each document gets an exponentially distributed key divided by its quality, and documents are
selected in key order until their cumulative size reaches the target.

No source is sorted in a single task. Progressively finer histograms of the keys locate the bucket
in which the target is reached, and only that bucket is sorted to get one cutoff per source. Only
the source table, with one row per source, passes through a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripworks.llm.frames import column, semi_join_lookup, join_lookup, unlisted
from tripworks.operators.combine import join_aggregate
from tripworks.operators.running import id_buckets, with_running_aggregate
from tripworks.sources import scratch

_MIN_QUALITY = 1e-6
_MAX_QUALITY = 1e6
# Each histogram has a few hundred buckets per source. At the finest resolution, a bucket holds at
# most about one millionth of the source's documents.
_BANDS_PER_DOUBLING = (2**2, 2**10, 2**18)
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus size, with at most `max_epochs` per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def word_count(text_column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(column(text_column), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def prose_quality(text_column: str = "text") -> Column:
    """Return a label-free quality score that starts at 1 and halves per symbol run per 50 bytes."""
    text = column(text_column)
    symbol_runs = regexp_count(text, lit(r"[!#$%&*<=>@\\^_{|}~]++"))
    return F.pow(0.5, try_divide(symbol_runs * 50.0, octet_length(text)))


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources_df = docs.select(column(source_column).alias("source")).distinct()
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources_df.withColumn("weight", lit(list(cycle))[source_index % len(cycle)])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    mix: MixConfig = MixConfig(),
) -> DataFrame:
    """Add `source_size`, the source's `target` size, and each row's number of `copies` in the mix.

    `weights` has a `weight` for each `source`. Null is treated as a regular source, and sources
    without a positive weight get no copies. Any shortfall in a source is redistributed by weight,
    and each source ends up within half a document of its target.

    A null size is treated as 0 and a null quality as the minimum. Sampling is deterministic given
    the seed and each row's id, size and quality. Among rows that tie on all of these, only as many
    as needed are selected. All rows and other columns are preserved; existing columns with the
    output names are overwritten.
    """
    source = column(source_column)
    size = greatest(size.cast("long"), lit(0))
    key = sampling_key(column(id_column), size, quality, mix.seed)
    keyed_df = docs.select(source.alias("source"), size.alias("size"), key.alias("key"))
    with scratch.held_briefly(keyed_df) as persisted_df:
        targets_df = scratch.materialize(
            _compute_source_targets(persisted_df, weights, mix)
        )
        cutoffs_df = _find_sampling_cutoffs(persisted_df, targets_df)
        plan_df = scratch.materialize(
            join_aggregate(targets_df, cutoffs_df, ["source"], "left")
        )

    packed_df = docs.select(
        struct("*").alias("row"), source.alias("source"), key.alias("key")
    )
    joined_df = join_lookup(
        _with_tie_rank(packed_df, plan_df), plan_df, {"source": col("source")}
    )
    is_sampled = expr("key < cutoff OR key = cutoff AND place < ties_taken")
    new_columns = {
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": col("epochs") + when(is_sampled, 1).otherwise(0),
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return joined_df.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    mix: MixConfig = MixConfig(),
) -> DataFrame:
    """Replicate each row according to `plan_mix`, adding a zero-based copy index as `epoch`."""
    packed_df = docs.select(
        struct("*").alias("doc"),
        column(id_column).alias("id"),
        column(source_column).alias("source"),
        size.alias("size"),
        quality.alias("quality"),
    )
    plan_df = plan_mix(
        packed_df, weights, col("size"), col("quality"), "id", "source", mix
    )
    copies_df = plan_df.selectExpr(
        "doc", "explode(slice(sequence(0, copies), 1, copies)) AS epoch"
    )
    doc_with_epoch = col("doc").withField("epoch", col("epoch"))
    return copies_df.select(doc_with_epoch.alias("doc")).select("doc.*")


def sampling_key(
    identifier: Column, size: Column, quality: Column, seed: int
) -> Column:
    """Return an exponential sampling key, derived from a hash to be stable across task retries."""
    filled_quality = nanvl(quality.cast("double"), lit(0.0))
    weight = least(greatest(filled_quality, lit(_MIN_QUALITY)), lit(_MAX_QUALITY))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), identifier, size), 12) + 0.5
    ) / 2.0**52
    return -log(uniform) / weight


def _compute_source_targets(
    keyed_df: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Compute each source's `target` size, full `epochs` and remainder to sample (`rest`).

    This is a water-filling allocation: as the amount per unit of weight rises, sources saturate in
    order of their size-to-weight ratio. Assuming too few or too many saturated sources
    underestimates that amount, so the correct value is the maximum over all positions in the order.
    """
    sizes_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_sums = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    cap = when(
        col("weight").isNotNull(), col("source_size") * mix.max_epochs
    ).otherwise(0)
    cap_ratio = cap / col("weight")
    window = Window.orderBy(cap_ratio, "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(mix.share)
    saturated_size = (
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(cap_ratio.desc(), desc("source"))
    )
    epochs = floor(
        col("target") / greatest("source_size", lit(1)) + _ROUNDING_TOLERANCE
    )
    return (
        join_aggregate(sizes_df, weight_sums, ["source"], "left")
        .withColumn("amount", (budget - saturated_size) / remaining_weight)
        .withColumn(
            "target", least(cap, F.max("amount").over(full_window) * col("weight"))
        )
        .select("source", "source_size", "target", epochs.cast("int").alias("epochs"))
        .withColumn("rest", col("target") - col("epochs") * col("source_size"))
    )


def _find_sampling_cutoffs(keyed_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the key at which each source reaches its `rest`, and how many tied rows to select."""

    def find_cutoff_row(totals_df: DataFrame, order_column: str) -> DataFrame:
        running_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        )
        remaining_df = totals_df.withColumn(
            "rest", col("rest") - (running_size - col("size"))
        )
        return remaining_df.filter("rest > 0 AND rest <= size")

    candidates_df = join_aggregate(
        keyed_df, targets_df.select("source", "rest"), ["source"]
    )
    for resolution in _BANDS_PER_DOUBLING:
        bucket = floor(log2("key") * resolution).alias("band")
        histogram = candidates_df.groupBy("source", bucket, "rest").agg(
            F.sum("size").alias("size")
        )
        cutoff_buckets = find_cutoff_row(histogram, "band").drop("size")
        candidates_df = join_aggregate(
            keyed_df.select("*", bucket), cutoff_buckets, ["source", "band"]
        )
    key_totals_df = candidates_df.groupBy("source", "key", "rest").agg(
        F.sum("size").alias("size"), count("*").alias("ties")
    )
    return find_cutoff_row(key_totals_df, "key").selectExpr(
        "source", "key AS cutoff", "ties", "round(ties * rest / size) AS ties_taken"
    )


def _with_tie_rank(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Rank rows tied at a cutoff where only some of the ties are selected. Other rows get 0."""
    partial_cutoffs = plan_df.filter("ties_taken BETWEEN 1 AND ties - 1").select(
        "source", "cutoff"
    )
    if partial_cutoffs.isEmpty():
        return df.withColumn("place", lit(0))
    join_keys = {"source": col("source"), "cutoff": col("key")}
    tied_df = semi_join_lookup(df, partial_cutoffs, join_keys).withColumn(
        "number", monotonically_increasing_id()
    )
    ranked_df = with_running_aggregate(
        scratch.materialize(tied_df),
        "place",
        F.sum,
        lit(1),
        keys=["source"],
        order_by="number",
        bands=id_buckets("number"),
    )
    unmatched_df = unlisted(df, partial_cutoffs, join_keys).withColumn("place", lit(0))
    return unmatched_df.unionByName(ranked_df.drop("number").fillna({"place": 0}))
