"""A Jaccard self-join with prefix, length and position filters (Xiao et al., 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.scratch import materialize

SETS_PER_SALT = 1_000


def similar_sets(
    elements_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs `set_a` < `set_b` with `similarity` >= `threshold`, and their `shared` count.

    `elements_df` is a stored table of distinct, non-null (`set_id`, `element`) rows. With each
    set sorted by ascending element frequency, two similar sets must have overlapping prefixes.
    Only the prefixes are joined, so an element found in nearly every set generates no candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    sizes_df = elements_df.groupBy("set_id").agg(F.count("*").alias("size"))
    frequencies_df = elements_df.groupBy("element").agg(F.count("*").alias("sets"))
    enriched_df = lookup_join(
        lookup_join(elements_df, sizes_df.where(col("size") >= min_size), "set_id"),
        frequencies_df,
        "element",
    )
    ordered = OrderedRows.of(enriched_df, ["set_id"], ["sets", "element"])
    ranked_df = ordered.scan(sums={"position": lit(1)}).rows.withColumn(
        "to_go", col("size") - col("position") + 1
    )
    in_prefix = _meets_ratio(col("to_go"), ratio, col("size"))
    candidates_df = _generate_candidate_pairs(
        materialize(ranked_df.where(in_prefix & (col("sets") > 1))), ratio
    )

    smaller_elements_df = lookup_join(
        candidates_df, elements_df.select("set_id", "element"), "set_id"
    )
    larger_elements_df = elements_df.select(col("set_id").alias("other_id"), "element")
    overlap_df = (
        lookup_join(
            smaller_elements_df,
            larger_elements_df,
            ["other_id", "element"],
            "left_semi",
        )
        .groupBy("set_id", "other_id", "both_sizes")
        .agg(F.count("*").alias("shared"))
    )
    union_size = col("both_sizes") - col("shared")
    return overlap_df.where(_meets_ratio(col("shared"), ratio, union_size)).select(
        least("set_id", "other_id").alias("set_a"),
        greatest("set_id", "other_id").alias("set_b"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _generate_candidate_pairs(prefixes_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Return pairs that share a prefix element and have enough elements left to reach `ratio`."""
    min_overlap_ratio = ratio / (1 + ratio)
    num_salts = ceil(col("sets") / SETS_PER_SALT)
    smaller_df = prefixes_df.where(
        _meets_ratio(col("to_go"), 2 * min_overlap_ratio, col("size"))
    ).withColumn("salt", pmod(xxhash64("set_id"), num_salts))
    larger_df = prefixes_df.select(
        "element",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        col("set_id").alias("other_id"),
        col("size").alias("other_size"),
        col("to_go").alias("other_to_go"),
    )
    return (
        smaller_df.join(larger_df, ["element", "salt"])
        .withColumn("both_sizes", col("size") + col("other_size"))
        .where(
            (struct("size", "set_id") < struct("other_size", "other_id"))
            & _meets_ratio(
                least("to_go", "other_to_go"), min_overlap_ratio, col("both_sizes")
            )
        )
        .select("set_id", "other_id", "both_sizes")
        .distinct()
    )


def _meets_ratio(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check `count >= ratio * total` in integer arithmetic, so no pair is lost to rounding."""
    return count * ratio.denominator >= total * ratio.numerator
