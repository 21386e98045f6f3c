"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight. A source that would exceed the epoch limit is capped,
and its excess is redistributed to the others. Each source is then repeated for as many full epochs as
its target allows, and the remainder is sampled from its documents in a seeded random order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidyroll.functions.names import temp_column_name, quote_identifier
from tidyroll.llm.common.columns import coalesce_empty, split_on_whitespace
from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import look_up
from tidyroll.operators.ordered import with_row_index
from tidyroll.storage import materialise, temporary_scratch

_BITS_PER_PASS = 8


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: `budget` is a multiple of the corpus word count, and `max_epochs` caps repeats per source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "position"
    )
    weight = get(
        lit([float(value) for value in cycle]),
        (col("position") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def allocate_repeats(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix, given one `weight` per `source`.

    Returns `doc_id`, its `size` in words, its source's `source_size` and `target`, the words `taken`,
    the number of `repeats`, and `source`. Documents are never split, and each source's sampled word
    count is within half a document of its target.

    Null is treated as a regular source. Sources with no words or no positive weight are excluded,
    and the budget is not reached if all remaining sources are capped. Null text counts as zero words,
    and long text is never truncated. Rows with equal `doc_id` and `text` (null-safe) share a sampling
    hash and are sampled as one document. Other columns are ignored, empty input gives empty output,
    and the result does not depend on partitioning.
    """
    sizes = _sizes(docs, config)
    plans = materialise(_build_sampling_plan(sizes, weights, config, "plan"), "plans")
    joined = look_up(sizes, plans, ["source"], ["draw"], size="plan_rows")
    return joined.withColumn(
        "repeats", _repeat_count(col("plan"), col("draw"))
    ).selectExpr(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        "size * repeats AS taken",
        "repeats",
        "source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of `docs` according to `allocate_repeats`, preserving all columns."""
    plan_col, hash_col, copy_col = (
        temp_column_name(stem, docs.columns) for stem in ("plan", "draw", "copy")
    )
    with temporary_scratch(docs.sparkSession) as persist:
        plans = persist(
            _build_sampling_plan(_sizes(docs, config), weights, config, plan_col),
            "plans",
        )
    joined = look_up(
        docs.withColumn(hash_col, _sampling_hash(config)),
        plans,
        ["source"],
        [hash_col],
        size=f"{plan_col}_rows",
    )
    copies = array_repeat(
        lit(0), _repeat_count(col(plan_col), col(hash_col)).cast("int")
    )
    return joined.withColumn(copy_col, explode(copies)).select(
        *map(quote_identifier, docs.columns)
    )


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", coalesce_empty("text"))


def _repeat_count(plan: Column, sampling_hash: Column) -> Column:
    return plan.epochs + when(sampling_hash <= plan.last_draw, 1).otherwise(0)


def _sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.size(split_on_whitespace(coalesce_empty("text"))).cast("bigint")
    return materialise(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(config).alias("draw")
        ),
        "sizes",
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig, plan_col: str
) -> DataFrame:
    """Return each source's row count and a `plan_col` struct of its size, target, full epochs and hash cutoff."""
    totals = summarise(sizes, ["source"], source_size="sum(size)", rows="count(*)")
    weights = summarise(
        weights.where("weight > 0"), ["source"], weight="double(sum(weight))"
    ).toDF("named", "weight")
    sources = materialise(
        totals.join(weights, expr("source <=> named"), "left").drop("named"), "sources"
    )
    targets = (
        sources.withColumn("target", _water_fill(sources, config))
        .withColumn("epochs", expr("ifnull(floor(try_divide(target, source_size)), 0)"))
        .withColumn("wanted", expr("target - epochs * source_size"))
    )
    cutoffs = _find_hash_cutoffs(sizes, targets.where("wanted > 0")).withColumnRenamed(
        "source", "named"
    )
    plans = targets.join(cutoffs, expr("source <=> named"), "left")
    fields = struct("source_size", "target", "epochs", "last_draw")
    return plans.select(
        "source", fields.alias(plan_col), col("rows").alias(f"{plan_col}_rows")
    )


def _water_fill(sources: DataFrame, config: MixConfig) -> Column:
    """Compute each source's target by raising the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(config.max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < col("weight") * level
        total, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(cap, zeroifnull("weight") * level)
        level = (
            config.budget * total - config.max_epochs * capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped


def _find_hash_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the sampling hash cutoff at which each source's cumulative word count is closest to `wanted`.

    This is a weighted quantile, found by narrowing the hash range one byte at a time. It avoids
    sorting a source's rows: each running total covers at most 256 partial sums.
    """
    ranges = remainders.selectExpr(
        "source", "wanted", "rows", f"{-(2**63)}L AS low", f"{2**63 - 1}L AS high"
    )
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        in_range = look_up(sizes, ranges, ["source"], ["draw"], size="rows").where(
            "draw BETWEEN low AND high"
        )
        buckets = summarise(
            in_range.withColumn("cell", shiftright("draw", shift)),
            ["source", "wanted", "rows", "cell"],
            words="sum(size)",
            low="min(draw)",
            high="max(draw)",
        )
        remaining = expr(
            "wanted - (sum(words) OVER (PARTITION BY source ORDER BY cell) - words)"
        )
        ranges = materialise(
            buckets.withColumn("wanted", remaining).where(
                "wanted > 0 AND wanted <= words"
            ),
            "draws",
        )
        if ranges.where("low < high").isEmpty():
            break
    return ranges.selectExpr(
        "source", "if(2 * wanted > words, low, try_subtract(low, 1)) AS last_draw"
    )
