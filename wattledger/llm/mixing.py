"""Mix sources to target weights using deterministic sampling on a hash of the document ID.

Each source is repeated for a number of full passes, plus one partial pass over the documents whose
hash is below the source's threshold. The threshold comes from a histogram of sizes by hash bucket,
refining only the bucket that contains the boundary. Documents are never sorted, and every budget
uses the same hash, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.columns import pack_rows, unpack_rows, word_count
from wattledger.llm.ranks import add_running_totals
from wattledger.operators.joins import salted_join
from wattledger.runtime.frames import union_all
from wattledger.runtime.scratch import Materializer, materialize, workspace

# Plan rows have a fixed width of under 100 bytes, so this many are safe to broadcast.
BROADCAST_SOURCES = 200_000

_HASH_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Quotas per source and budget: `source_size`, `target`, full `passes` and hash `threshold`."""

    quotas: DataFrame
    budgets: tuple[float, ...]
    n_sources: int
    seed: int


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` in words so planning does not rescan the text."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def assign_round_robin_weights(
    doc_sizes: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` the next `weight` in `cycle`, in code point order with nulls last."""
    ranked, _ = add_running_totals(
        doc_sizes.select("source").distinct(), ["source"], F.lit(1)
    )
    index = (F.col("rank") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([float(w) for w in cycle]), index).alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix for each budget, given as a multiple of the total `size` of `doc_sizes`.

    A budget is allocated to sources in proportion to `weight`. Each target is capped at
    `max_passes` times the source size; the excess is redistributed to the other sources, or left
    unused if all are capped. Null is treated as a regular source. Sources without a positive
    weight get no allocation, and null sizes count as 0. The sampled size is within about half a
    document of the target, where rows with the same ID, or with a null ID, count as one document.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_passes < 1:
        raise ValueError("a mix needs budgets of at least 0, and at least one pass")
    size = F.coalesce("size", F.lit(0)).alias("size")
    hashed = doc_sizes.select(
        _source_key().alias("key"), _hash(seed).alias("hash"), size
    )
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = hashed.groupBy("key").agg(F.sum("size").alias("source_size"))

    with workspace(doc_sizes.sparkSession) as checkpoint:
        sources = source_sizes.join(weights, "key", "left")
        sources = checkpoint(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        n_sources, total_size = (
            sources.agg(F.count("*"), F.sum("source_size")).fillna(0).first()
        )
        targets = union_all(
            _allocate_targets(sources, budget * total_size, max_passes).withColumn(
                "budget", F.lit(budget)
            )
            for budget in budgets
        ).withColumn(
            "passes", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        remainders = targets.selectExpr(
            "key", "budget", "bigint(round(target - passes * source_size)) AS wanted"
        )
        thresholds = _compute_hash_thresholds(
            hashed, remainders.filter("wanted > 0"), checkpoint
        )
        quotas = targets.join(thresholds, ["key", "budget"], "left").fillna(
            0, ["threshold"]
        )
        return MixPlan(materialize(quotas.drop("weight")), budgets, n_sources, seed)


def mix_report(doc_sizes: DataFrame, plan: MixPlan, budget: float) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `copies` for each document."""
    return _with_copies(doc_sizes, plan, budget).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "row.size * copies AS taken",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: MixPlan, budget: float) -> DataFrame:
    """Emit the planned number of copies of each row, dropping sources missing from the plan."""
    repeats = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return unpack_rows(
        _with_copies(docs, plan, budget).select("row", F.explode(repeats))
    )


def _source_key() -> Column:
    return F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))


def _hash(seed: int) -> Column:
    digest = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(digest, 64 - _HASH_BITS)


def _with_copies(rows: DataFrame, plan: MixPlan, budget: float) -> DataFrame:
    if budget not in plan.budgets:
        raise ValueError(f"the plan has the budgets {plan.budgets}, not {budget}")
    packed = pack_rows(rows, key=_source_key(), hash=_hash(plan.seed))
    quotas = plan.quotas.filter(F.col("budget") == float(budget))
    if plan.n_sources <= BROADCAST_SOURCES:
        joined = packed.join(F.broadcast(quotas), "key")
    else:
        joined = salted_join(packed, quotas, ["key"], "hash", "inner")
    return joined.withColumn("copies", F.expr("passes + if(hash < threshold, 1, 0)"))


def _allocate_targets(
    sources: DataFrame, total_target: float, max_passes: int
) -> DataFrame:
    """Add each source's `target` by water-filling, until fully allocated or all are capped."""
    cap = max_passes * F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (total_target - capped_size) / uncapped_weight <= size_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, cap.cast("double"))
            )
        size_per_weight = (total_target - capped_size) / uncapped_weight


def _compute_hash_thresholds(
    hashed: DataFrame, remainders: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Find the hash below which each source's cumulative size is closest to `wanted`."""
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    boundaries = remainders.withColumn("prefix", F.lit(0))
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        rows = hashed.withColumn("prefix", F.shiftright("hash", shift))
        if shift < _HASH_BITS:
            rows = rows.join(boundaries, ["key", "prefix"], "left_semi")
        bucket = F.shiftright("hash", shift - _BUCKET_BITS).alias("bucket")
        histogram = rows.groupBy("key", "prefix", bucket).agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        targets = boundaries.select("key", "prefix", "budget", "wanted")
        boundaries = checkpoint(
            histogram.join(targets, ["key", "prefix"])
            .withColumn(
                "wanted",
                F.col("wanted") - F.sum("size").over(bucket_window) + F.col("size"),
            )
            .filter("0 < wanted AND wanted <= size")
            .withColumn("prefix", F.col("bucket"))
        )
        if boundaries.filter("low < high").isEmpty():
            break
    return boundaries.selectExpr(
        "key", "budget", "low + if(2 * wanted >= size, 1, 0) AS threshold"
    )
