"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

Each document has an expected copy count proportional to its preference. The integer part is guaranteed, and the
fractional part is the inclusion probability of one extra copy. Documents are ranked by random odds divided by
inclusion odds, then selected in rank order until the source reaches its target size.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions.numbers import or_zero
from tallyfall.llm.frames import uniform, unique_column_name
from tallyfall.llm.texts import WORD_PATTERN
from tallyfall.operators.ranking import with_running_totals
from tallyfall.sources.scratch import materialize, workspace

# Quantization steps per doubling. Keeps the number of distinct preferences small regardless of source size.
_PREFERENCE_STEPS = 8


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return or_zero(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*(F.lit(float(weight)) for weight in weights))[
        position % len(weights)
    ]


@dataclass(frozen=True, eq=False)
class SourceMix:
    """Allocate ``scale`` times the corpus size across sources by ``weights``, an expression over one row per source.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A
    source's sampled size is within half a document of its target. ``size`` defaults to the word count.
    ``preference`` builds a sampling weight from the size and any other columns; the default is uniform per source.

    Null is treated as a separate source. Null or negative sizes, preferences and weights count as 0 and yield no
    copies. Rows with the same ``doc_id``, including null, share a random draw. Only sizes are sorted, never texts.
    """

    weights: Column
    scale: float = 1.0
    max_copies: int = 4
    size: Column | None = None
    preference: Callable[[Column], Column] | None = None
    seed: int = 0

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace each document's ``size``, ``source_size``, ``target`` and number of sampled ``copies``."""
        mix_col = unique_column_name(docs, "mix")
        output_cols = {
            name: F.col(mix_col)[name]
            for name in ("size", "source_size", "target", "copies")
        }
        return self._decide(docs, mix_col).withColumns(output_cols).drop(mix_col)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus, emitting each row unchanged once per copy."""
        mix_col = unique_column_name(docs, "mix")
        copy_col = unique_column_name(docs, "copy")
        copies = F.explode(F.array_repeat(F.lit(0), F.col(mix_col)["copies"]))
        return (
            self._decide(docs, mix_col)
            .withColumn(copy_col, copies)
            .drop(mix_col, copy_col)
        )

    def _decide(self, docs: DataFrame, result_col: str) -> DataFrame:
        size_col, unit_col, plan_col = (
            unique_column_name(docs, name) for name in ("size", "unit", "plan")
        )
        doc_size = F.greatest(
            word_count() if self.size is None else self.size, F.lit(0)
        ).cast("long")
        docs = (
            docs.withColumn(size_col, doc_size)
            .withColumn(unit_col, self._unit(F.col(size_col)))
            .drop(size_col)
        )
        with workspace(docs.sparkSession) as checkpoint:
            units = checkpoint(docs.select(f"{unit_col}.*"))
            buckets = checkpoint(
                units.groupBy("group", "preference").agg(F.sum("size").alias("size"))
            )
            targets = _source_targets(
                buckets, self.weights, self.scale, self.max_copies
            )
            levels = checkpoint(_copy_levels(buckets, targets, self.max_copies))
            plans = materialize(
                levels.join(
                    _rank_cutoffs(units, levels, self.max_copies), "group", "left"
                )
            )

        unit, plan = F.col(unit_col), F.col(plan_col)
        whole_copies, rank = _whole_copies_and_rank(
            unit, plan["level"], self.max_copies
        )
        copies = whole_copies + F.coalesce(rank <= plan["cutoff"], F.lit(False)).cast(
            "int"
        )
        result = plan.withField("size", unit["size"]).withField(
            "copies", copies.cast("int")
        )
        joined = docs.join(
            plans.select(F.struct("*").alias(plan_col)),
            unit["group"] == plan["group"],
            "left",
        )
        return joined.withColumn(result_col, result).drop(unit_col, plan_col)

    def _unit(self, size: Column) -> Column:
        """Build a document's sampling unit. The source is wrapped in a struct to make the join key null-safe."""
        steps = F.round(
            F.log2(self.preference(size) if self.preference else F.lit(1.0))
            * _PREFERENCE_STEPS
        )
        return F.struct(
            F.struct("source").alias("group"),
            size.alias("size"),
            or_zero(F.pow(2, steps / _PREFERENCE_STEPS)).alias("preference"),
            uniform("doc_id", F.lit(self.seed)).alias("draw"),
        )


def _whole_copies_and_rank(
    unit: Column, level: Column, max_copies: int
) -> tuple[Column, Column]:
    """Return the guaranteed copy count and the Pareto rank for an extra copy (null if there is no fractional part)."""
    expected = F.when(
        unit["size"] > 0, F.least(level * unit["preference"], F.lit(max_copies))
    ).otherwise(0.0)
    inclusion_prob = expected - F.floor(expected)
    return F.floor(expected), F.try_divide(
        unit["draw"] / (1 - unit["draw"]), inclusion_prob / (1 - inclusion_prob)
    )


def _with_fill_level(
    df: DataFrame, keys: list[str], budget: Column, cap: Column, weight: Column
) -> DataFrame:
    """Add the water-filling ``level`` at which ``least(cap, level * weight)`` sums to each summary group's budget.

    The sum is concave in the level, so the solution is the maximum over k of the level with the first k rows capped.
    """
    window = Window.partitionBy(*keys)
    preceding = window.orderBy(F.try_divide(cap, weight).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    uncapped_weight = F.sum(weight).over(window) - or_zero(
        F.sum(weight).over(preceding)
    )
    level = F.when(
        weight > 0,
        F.try_divide(budget - or_zero(F.sum(cap).over(preceding)), uncapped_weight),
    )
    return df.withColumn("level", level).withColumn(
        "level", or_zero(F.max("level").over(window))
    )


def _source_targets(
    buckets: DataFrame, weights: Column, scale: float, max_copies: int
) -> DataFrame:
    sources = (
        buckets.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("group.source"))
        .withColumn("weight", F.greatest(weights, F.lit(0.0)))
        .withColumn(
            "budget", F.sum("source_size").over(Window.partitionBy()) * float(scale)
        )
    )
    cap = F.col("source_size") * float(max_copies)
    levels = _with_fill_level(sources, [], F.col("budget"), cap, F.col("weight"))
    return levels.select(
        "group",
        "source_size",
        F.least(cap, F.col("level") * F.col("weight")).alias("target"),
    )


def _copy_levels(buckets: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Return each source's expected copies per unit of preference and the size left to sample after whole copies."""
    size = F.col("size")
    preference = F.col("preference")
    levels = _with_fill_level(
        buckets.join(targets, "group"),
        ["group"],
        F.col("target"),
        size * float(max_copies),
        size * preference,
    )
    whole_copies, _ = _whole_copies_and_rank(
        F.struct(size, preference), F.col("level"), max_copies
    )
    return levels.groupBy("group", "source_size", "target", "level").agg(
        (F.col("target") - F.sum(whole_copies * size)).alias("remainder")
    )


def _rank_cutoffs(units: DataFrame, levels: DataFrame, max_copies: int) -> DataFrame:
    """Return each source's last rank that moves the sample closer to ``remainder``. No task sorts a whole source."""
    _, rank = _whole_copies_and_rank(
        F.struct("size", "preference", "draw"), F.col("level"), max_copies
    )
    ranked = (
        units.join(levels, "group")
        .groupBy("group", "remainder", rank.alias("rank"))
        .agg(F.sum("size").alias("size"))
        .where(F.col("rank").isNotNull())
    )
    running_totals = with_running_totals(
        ranked, ["group"], ["rank"], {"size": F.col("size")}
    )
    selected = running_totals.where(
        F.col("running_size") - F.col("size") / 2 < F.col("remainder")
    )
    return selected.groupBy("group").agg(F.max("rank").alias("cutoff"))
