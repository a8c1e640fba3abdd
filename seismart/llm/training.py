"""Shared training utilities for the classifiers: bounded stratified sampling and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismart.runtime import create_local_dataframe


def balanced_sample(
    df: DataFrame, key: str, value: Column, sample_size: int
) -> DataFrame:
    """Return (label, draw, value) for at most ``sample_size`` distinct (``label``, ``key``) pairs, sorted by draw.

    Each label gets an equal quota, and labels below the quota keep all their rows. ``value`` is computed from
    the key, for sampled rows only. Sampling is hash-based, so it is deterministic across runs.
    """
    counts = (
        df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(sample_size)
        .collect()
    )
    fractions = [(label, sample_size / len(counts) / count) for label, count in counts]
    schema = f"label {df.schema['label'].dataType.simpleString()}, share double"
    uniform = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    sampled = df.join(
        F.broadcast(create_local_dataframe(df.sparkSession, fractions, schema)), "label"
    )
    sampled = sampled.select(
        "label", key, (uniform / F.col("share")).alias("draw")
    ).where("draw < 1")
    return (
        sampled.distinct()
        .select("label", "draw", value)
        .orderBy("draw", "label")
        .limit(sample_size)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    steps: int,
    rate: float,
    batch_size: int = 128,
) -> None:
    """Update ``parameters`` in place with Adam. ``gradient_fn`` maps a batch of example indexes to gradients."""
    rng = np.random.default_rng(0)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, steps + 1):
        batch = rng.choice(num_examples, min(batch_size, num_examples), replace=False)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradient_fn(batch), moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
