"""Source mixing with weights that change over the course of training.

A source's schedule lists its weight at evenly spaced knots from the start of training to the end,
with linear interpolation in between. The schedule's integral determines the source's total tokens, and
its shape determines when they are consumed, giving a cumulative token demand curve. Each source's
documents form a shuffled stream that repeats as needed. Inverting the curve at a document's offset
in the stream gives its scheduled time, and the cumulative demand across all sources at that time
is its training position.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.llm.frames import (
    document_id,
    estimate_num_partitions,
    with_running_total,
    word_count,
)
from seismart.runtime import create_local_dataframe, materialize

Source = str | None
Schedules = Mapping[Source, Sequence[float]]

MAX_SOURCES = 100_000

_BLOCK_ROWS = 20_000
# A demand curve segment: cumulative tokens before it, and the rate (tokens per segment) at its start and end.
_SEGMENT_SCHEMA = "struct<before: double, opening: double, closing: double>"


def mean_weight(schedule: Sequence[float]) -> Fraction:
    """Return a schedule's mean weight, i.e. its integral over the full training run."""
    if len(schedule) == 0 or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            f"a schedule needs finite weights of 0 or more, not {schedule!r}"
        )
    weights = [Fraction(weight) for weight in schedule]
    return (
        weights[0]
        if len(weights) == 1
        else (sum(weights) - (weights[0] + weights[-1]) / 2) / (len(weights) - 1)
    )


def allocate_source_budgets(
    sizes: Mapping[Source, int], schedules: Schedules, budget: float, max_epochs: float
) -> dict[Source, float]:
    """Allocate ``budget`` times the total size across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    """
    weights = {
        source: weight
        for source in sizes
        if (weight := mean_weight(schedules.get(source, [0])))
    }
    targets = dict.fromkeys(sizes, 0.0)
    tokens_left = Fraction(budget) * sum(sizes.values())
    weight_left = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        target = min(
            tokens_left * weights[source] / weight_left,
            Fraction(max_epochs) * sizes[source],
        )
        tokens_left, weight_left, targets[source] = (
            tokens_left - target,
            weight_left - weights[source],
            float(target),
        )
    return targets


def _demand_curves(targets: Mapping[Source, float], schedules: Schedules) -> np.ndarray:
    """Build each source's demand curve, segmented at the knots of all schedules."""
    source_weights = [
        np.asarray(schedules[source] if target else [1], float)
        for source, target in targets.items()
    ]
    knots = np.unique(
        np.concatenate(
            [
                np.linspace(0, 1, num_knots)
                for num_knots in {2, *map(len, source_weights)}
            ]
        )
    )
    curves = np.zeros((len(source_weights), len(knots) - 1, 3))
    for curve, weights, target in zip(
        curves, source_weights, targets.values(), strict=True
    ):
        rates = (
            np.interp(knots, np.linspace(0, 1, len(weights)), weights)
            * target
            / float(mean_weight(weights))
        )
        curve[:, 1], curve[:, 2] = rates[:-1] * np.diff(knots), rates[1:] * np.diff(
            knots
        )
        curve[1:, 0] = np.cumsum(curve[:-1, 1:].mean(axis=1))
    return curves


def _training_position(stream_offset: Column, total_curve: np.ndarray) -> Column:
    """Return the cumulative token demand across all sources when the row's ``curve`` reaches ``stream_offset``."""
    index = F.size(F.filter("curve", lambda seg: seg.before < stream_offset)) - 1
    segment, (base, start_rate, end_rate) = F.col("curve")[index], (
        F.lit(v)[index] for v in total_curve.T.tolist()
    )
    segment_offset = stream_offset - segment.before
    rate = F.sqrt(
        F.greatest(
            segment.opening**2
            + 2 * (segment.closing - segment.opening) * segment_offset,
            F.lit(0.0),
        )
    )
    fraction = F.least(
        F.try_divide(2 * segment_offset, segment.opening + rate), F.lit(1.0)
    )
    return base + start_rate * fraction + (end_rate - start_rate) * fraction**2 / 2


def plan_mixture(
    documents: DataFrame,
    schedules: Schedules | Callable[[Sequence[Source]], Schedules],
    budget: float = 1.0,
    max_epochs: float = 2,
    size: Column | None = None,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """Return (document, size, source_size, target, copies, positions) per row; ``document`` holds the input row.

    ``schedules`` may be a callable that takes the distinct ``source`` values, sorted by code point with null last.
    Sources without a schedule are not sampled, and null is treated as a regular source. ``size`` defaults
    to the word count. Documents are never split: one is sampled whenever its midpoint falls within
    the target, so a source misses its target by at most half a document, regardless of document length.

    Null and empty texts have size 0 and are never sampled. Duplicate rows and rows with a null id count
    as separate documents. The result is deterministic given the rows and ``seed``, except for the order of
    rows with the same source, id and size. Empty input returns no rows. One total per source is collected
    to the driver, and a ``ValueError`` is raised if there are more than ``max_sources`` sources.
    """
    size = F.greatest(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    ).alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("group")
    keyed_docs = documents.select(
        F.struct("*").alias("document"), document_id(), size, source_key
    )
    keyed_docs = keyed_docs.withColumn(
        "draw", F.xxhash64("doc_id", "size", F.lit(seed))
    )
    # Blocks are contiguous ranges of the `draw` hash, so the block count does not affect the order.
    block_bits = estimate_num_partitions(
        documents, documents.count(), _BLOCK_ROWS
    ).bit_length()
    keyed_docs = keyed_docs.withColumn("block", F.shiftright("draw", 64 - block_bits))
    block_totals = materialize(
        keyed_docs.groupBy("group", "block").agg(F.sum("size").alias("total"))
    )

    sizes = dict(
        block_totals.groupBy("group.source")
        .sum("total")
        .limit(max_sources + 1)
        .collect()
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them or raise max_sources"
        )
    sizes = {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source))
    }
    schedules = schedules(list(sizes)) if callable(schedules) else schedules
    targets = allocate_source_budgets(sizes, schedules, budget, max_epochs)
    curves = _demand_curves(targets, schedules)
    segments = {
        source: list(map(tuple, curve))
        for source, curve in zip(sizes, curves, strict=True)
    }
    source_plans = create_local_dataframe(
        documents.sparkSession,
        [
            ((source,), sizes[source], targets[source], segments[source])
            for source in sizes
        ],
        f"group struct<source: string>, source_size long, target double, curve array<{_SEGMENT_SCHEMA}>",
    )

    docs_with_offsets = with_running_total(
        keyed_docs, block_totals, "group", ["draw", "doc_id"], F.col("size"), "offset"
    )
    midpoint = F.col("offset") + F.col("size") / 2
    num_copies = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(midpoint, F.col("copies").cast("int")),
        lambda base_offset, epoch: _training_position(
            base_offset + epoch * F.col("source_size"), curves.sum(axis=0)
        ),
    )
    plan = docs_with_offsets.join(F.broadcast(source_plans), "group").withColumn(
        "copies", num_copies
    )
    return plan.select(
        "document",
        "size",
        "source_size",
        "target",
        "copies",
        positions.alias("positions"),
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one (position, epoch, document) row per sample, globally sorted by position."""
    samples = plan.select(
        F.posexplode("positions").alias("epoch", "position"), "document"
    )
    return samples.select("position", "epoch", "document").orderBy(
        "position", "document.source"
    )
