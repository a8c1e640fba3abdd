"""Star joins that enrich facts with dimension attributes."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.operators.joins import skew_join
from seismart.operators.ranking import min_per_key


@dataclass(frozen=True)
class DimensionJoin:
    """Specification of a join from a fact table to a dimension.

    ``attributes`` maps output column names to dimension columns. Unless the join key is ``unique``,
    the dimension is deduplicated by keeping the first row per key, ordered by those columns.
    """

    dimension: DataFrame
    key: str
    attributes: Mapping[str, str]
    unique: bool = False


def star_join(
    facts: DataFrame, joins: Iterable[DimensionJoin], attributes: Collection[str]
) -> DataFrame:
    """Add ``attributes``, joining only the dimensions that provide them. No fact row is dropped or duplicated."""
    for join in joins:
        selected_cols = [
            F.col(column).alias(name)
            for name, column in join.attributes.items()
            if name in attributes
        ]
        if selected_cols:
            order_by = list(join.attributes.values())
            dimension = (
                join.dimension
                if join.unique
                else min_per_key(join.dimension, [join.key], order_by)
            )
            facts = skew_join(
                facts, dimension.select(join.key, *selected_cols), [join.key]
            )
    unknown = sorted(set(attributes) - set(facts.columns))
    if unknown:
        raise ValueError(f"no dimension has the attributes {unknown}")
    return facts
