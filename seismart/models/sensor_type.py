"""Classification of sensors as broadband or short-period from their recording metadata.

The model is naive Bayes over binned metadata. Its statistics are plain counts, so it trains in one
pass, the result is independent of partitioning, and holding out a fold of stations only removes its counts.
It counts stations rather than recordings, so a single high-volume station cannot dominate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismart.functions.parsing import finite
from seismart.sources.parquet import read_table, write_table
from seismart.warehouse.facts import join_periods

BROADBAND, SHORT_PERIOD = "BB", "SP"
INPUTS = ("channel", "sampling_rate", "delta", "npts", "calib")
FOLDS = 10
# Additive smoothing: each feature value gets this pseudo-count of stations, split by the overall class distribution.
PRIOR_STATIONS = 2.0

_NO_FOLD = -1
_BAND_BUCKETS = 1 << 14
_TABLE = "sensor_type_model"


def _log_scale_bin(value: Column, bins_per_octave: float) -> Column:
    return F.floor(F.log2(finite(F.abs(value))) * bins_per_octave + 0.5)


def _features() -> dict[str, Column]:
    """Return binned features chosen to minimise redundancy: the sample interval is only a fallback for a
    missing rate, and the sample count is converted to a duration. Invalid inputs become null and are ignored.
    """
    rate = F.coalesce(
        F.nullifzero(finite(F.col("sampling_rate"))), F.try_divide(F.lit(1.0), "delta")
    )
    # The last letter of a channel code only encodes orientation. Hashing the rest bounds the model size.
    band = F.pmod(
        F.xxhash64(F.regexp_replace("channel", r".\z", "")), F.lit(_BAND_BUCKETS)
    )
    return {
        "band": F.when(F.isnotnull("channel"), band),
        "rate": _log_scale_bin(rate, 4),
        "duration": _log_scale_bin(F.try_divide("npts", rate), 0.25),
        "gain": _log_scale_bin(F.col("calib"), 1),
    }


def _fold() -> Column:
    return F.pmod(F.xxhash64("station"), F.lit(FOLDS)).cast("int")


def labelled_recordings(recordings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per record with its inputs and ``known_type``, which is null unless its periods agree on one."""
    declared_type = F.col("tipo_resposta_sensor")
    has_bb, has_sp = (
        F.bool_or(declared_type.eqNullSafe(label))
        for label in (BROADBAND, SHORT_PERIOD)
    )
    label = F.when(has_bb & ~has_sp, BROADBAND).when(has_sp & ~has_bb, SHORT_PERIOD)
    grouped = join_periods(recordings, periods, "left").groupBy(
        "record_id", "station", *INPUTS
    )
    return grouped.agg(label.alias("known_type"))


@dataclass(frozen=True)
class SensorTypeModel:
    """Log-likelihood ratios by (held_out, feature, value): one model per held-out fold, plus one for all stations."""

    weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> SensorTypeModel:
        """Fit the model on rows with a non-null ``known_type``."""
        features = {**_features(), "any": F.lit(0)}
        station_features = (
            labelled.dropna(subset="known_type")
            .withColumns(features)
            .unpivot(["station", "known_type"], list(features), "feature", "value")
            .dropna(subset="value")
            .distinct()
        )
        is_broadband = F.col("known_type") == BROADBAND
        counts = (
            station_features.groupBy(_fold().alias("fold"), "feature", "value")
            .agg(
                F.count_if(is_broadband).alias("bb"),
                F.count_if(~is_broadband).alias("sp"),
            )
            .withColumn(
                "held_out", F.explode(F.sequence(F.lit(_NO_FOLD), F.lit(FOLDS - 1)))
            )
            .where("fold <> held_out")
            .groupBy("held_out", "feature", "value")
            .agg(F.sum("bb").alias("bb"), F.sum("sp").alias("sp"))
        )
        bb, sp = F.col("bb"), F.col("sp")
        bb_fraction = F.max(
            F.when(F.col("feature") == "any", (bb + 1) / (bb + sp + 2))
        ).over(Window.partitionBy("held_out"))
        weight = F.log(bb / bb_fraction + PRIOR_STATIONS) - F.log(
            sp / (1 - bb_fraction) + PRIOR_STATIONS
        )
        return cls(
            counts.select("held_out", "feature", "value", weight.alias("weight")).where(
                "feature <> 'any'"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SensorTypeModel:
        """Load a saved model from ``model_dir``."""
        return cls(read_table(spark, model_dir, _TABLE))

    def save(self, model_dir: str) -> SensorTypeModel:
        """Write the model to ``model_dir`` and return the saved model."""
        return SensorTypeModel(write_table(self.weights, model_dir, _TABLE))

    def predict(self, df: DataFrame, held_out: bool = False) -> DataFrame:
        """Add ``predicted_type`` and ``bb_probability``, assuming equal class priors.

        With ``held_out``, each row is scored out-of-fold, by the model trained without its station code.
        """
        scored = df.withColumn("_held_out", _fold() if held_out else F.lit(_NO_FOLD))
        log_odds = F.lit(0.0)
        for name, value in _features().items():
            join_keys = ["_held_out", f"_{name}"]
            weights = self.weights.where(F.col("feature") == name).select(
                "held_out", "value", "weight"
            )
            scored = scored.withColumn(f"_{name}", value).join(
                weights.toDF(*join_keys, f"_{name}_weight"), join_keys, "left"
            )
            log_odds += F.zeroifnull(f"_{name}_weight")
        probability = 1 / (1 + F.exp(-log_odds))
        predicted = F.when(probability >= 0.5, BROADBAND).otherwise(SHORT_PERIOD)
        return scored.select(
            *df.columns,
            predicted.alias("predicted_type"),
            probability.alias("bb_probability"),
        )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return the recording count, distinct station count and recall for each known type."""
    is_correct = (F.col("known_type") == F.col("predicted_type")).cast("int")
    return (
        predictions.dropna(subset="known_type")
        .groupBy("known_type")
        .agg(
            F.count("*").alias("recordings"),
            F.count_distinct("station").alias("stations"),
            F.avg(is_correct).alias("recall"),
        )
    )
