"""Data quality checks for a star schema. Violations are returned as DataFrames, never raised."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismart.operators.joins import union_all
from seismart.runtime import repartition_by_size


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (table_name, column_name, null_count) for each column with nulls, scanning each table once.

    A table without nulls gets one row with a null column name. Names are lowercased.
    """

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{column.lower()}', count_if(`{column}` IS NULL)" for column in df.columns
        )
        return df.agg(
            F.lit(name.lower()).alias("table_name"),
            F.expr(f"map({map_entries})").alias("nulls"),
        )

    nonzero_counts = F.map_filter("nulls", lambda _, count: count > 0)
    profiles = union_all(count_nulls(name, df) for name, df in tables.items())
    return profiles.select(
        "table_name", F.explode_outer(nonzero_counts).alias("column_name", "null_count")
    ).fillna(0)


def table_summary(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> DataFrame:
    """Return each table's ``row_count``, ``key_count`` (distinct non-null keys) and ``null_cells``."""

    def select_row_stats(name: str, df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(
            f"int(`{column}` IS NULL)" for column in df.columns
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"`{keys[name]}` AS key",
            f"{null_count_expr} AS nulls",
        )

    stats = union_all(select_row_stats(name, df) for name, df in tables.items())
    # One placeholder row per table keeps empty tables in the result without affecting the counts.
    names = stats.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    return (
        stats.unionByName(names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("nulls").alias("row_count"),
            F.count_distinct("key").alias("key_count"),
            F.zeroifnull(F.sum("nulls")).alias("null_cells"),
        )
    )


def _count_key_references(keys_df: DataFrame) -> DataFrame:
    """Return partial (key_column, key_value, uses) counts per Arrow batch, so a task holds one batch at a time."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.schema.names:
                values, counts = batch[name].value_counts().flatten()
                yield pa.record_batch(
                    {
                        "key_column": pa.repeat(name, len(values)),
                        "key_value": values,
                        "uses": counts,
                    }
                )

    common_type = dict(
        keys_df.unpivot([], keys_df.columns, "key_column", "key_value").dtypes
    )["key_value"]
    cast_df = keys_df.select(
        *(F.col(name).cast(common_type) for name in keys_df.columns)
    )
    return cast_df.mapInArrow(
        count_values, f"key_column string, key_value {common_type}, uses bigint"
    )


def find_foreign_key_violations(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values in ``facts`` that do not match exactly one dimension row.

    ``dimensions`` maps each key column to its dimension table. Both sides are counted in a single
    aggregation instead of a join, so skewed keys add no cost. The partition count scales with the
    input size, since the cardinality of some keys is close to the number of facts.
    """
    reference_counts = _count_key_references(facts.select(*dimensions))
    dimension_keys = (
        df.selectExpr(
            f"'{key}' AS key_column", f"`{key}` AS key_value", "0L AS uses"
        ).dropna()
        for key, df in dimensions.items()
    )
    violation_type = (
        F.when(F.isnull("key_value"), "null_key")
        .when(F.col("dimension_rows") == 0, "missing")
        .otherwise("ambiguous")
    )
    return (
        repartition_by_size(
            union_all([reference_counts, *dimension_keys]), ["key_value"]
        )
        .groupBy("key_column", "key_value")
        .agg(
            F.count_if(F.col("uses") == 0).alias("dimension_rows"),
            F.sum("uses").alias("fact_count"),
        )
        .where("fact_count > 0 AND dimension_rows <> 1")
        .select(
            "key_column",
            "key_value",
            violation_type.alias("problem"),
            "dimension_rows",
            "fact_count",
        )
    )


def find_rollup_violations(
    dimension: DataFrame, levels: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return children with multiple or missing parents. ``levels`` maps each level to its (child, parent) columns."""
    edges = [
        F.struct(
            F.lit(level).alias("child_level"),
            F.col(child).alias("child"),
            F.col(parent).alias("parent"),
        )
        for level, (child, parent) in levels.items()
    ]
    return (
        dimension.select(F.inline(F.array(*edges)))
        .dropna(subset="child")
        .groupBy("child_level", "child")
        .agg(
            F.count_distinct("parent").alias("parent_count"),
            F.count_if(F.isnull("parent")).alias("orphan_rows"),
        )
        .where("parent_count > 1 OR orphan_rows > 0")
    )
