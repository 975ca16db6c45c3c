"""A model registry that stores fitted models by name and version in a single table."""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.functions.arrays import from_bytes, serialize_arrays
from ticketloom.functions.numeric import null_to_zero
from ticketloom.runtime import create_local_dataframe
from ticketloom.sources.tables import Table

logger = logging.getLogger(__name__)

# Model names published by the training jobs.
SEGMENTATION_MODEL = "segmentation-player-kmeans"
ANOMALY_MODEL = "anomaly-retailer-claims"
SYSTEM_MODEL = "location-system-forecast"
GAME_MODEL_PREFIX = "forecast-"

# Two games may share a model name ("Pick 3" and "pick-3"), so the series is part of the key.
_MODEL_KEY = ["model_name", "series"]
_MODEL_SCHEMA = (
    "model_name string, series string, features array<string>, payload binary"
)


def game_model_name(game_name: Column | str) -> Column:
    """Return the name of a game's sales forecasting model."""
    slug = F.replace(F.lower(game_name), F.lit(" "), F.lit("-"))
    return F.concat(F.lit(GAME_MODEL_PREFIX), slug)


class ModelStore:
    """Publishes models atomically and reads back the latest version of each.

    Each row holds a model's name, the ``series`` it was fitted on (empty if there is only one), its
    ordered ``features``, a ``payload`` with everything needed for inference, and optionally its
    training ``settings`` as JSON. Earlier versions remain readable. With a ``run_id``, publishing
    is idempotent for each step.
    """

    def __init__(
        self, spark: SparkSession, path: str, run_id: str | None = None
    ) -> None:
        self._spark = spark
        self._table = Table(spark, path)
        self._run_id = run_id

    def publish(self, models: DataFrame, step: str, order: str = "series") -> None:
        """Append each row as its model's next version, sequenced by the ``order`` column."""
        version_window = Window.partitionBy(*_MODEL_KEY).orderBy(order)
        versioned = models.withColumn("version", F.row_number().over(version_window))
        if self._table.exists():
            prior_versions = self._highest(self.versions()).withColumnRenamed(
                "version", "before"
            )
            versioned = versioned.join(prior_versions, _MODEL_KEY, "left").withColumn(
                "version", F.col("version") + null_to_zero("before")
            )
        settings_expr = (
            "settings" if "settings" in models.columns else "string(NULL) AS settings"
        )
        records = versioned.selectExpr(
            *_MODEL_KEY, "features", "payload", "version", settings_expr
        )
        self._table.append(records, self._run_id and f"{self._run_id}/{step}")

    def versions(self) -> DataFrame:
        """Return all published versions of all models."""
        if self._table.exists():
            return self._table.read()
        return create_local_dataframe(
            self._spark, [], f"{_MODEL_SCHEMA}, version int, settings string"
        )

    def latest(self, predicate: Column | None = None) -> DataFrame:
        """Return each model's latest version. ``predicate`` can filter on name or series."""
        versions = (
            self.versions() if predicate is None else self.versions().filter(predicate)
        )
        return versions.join(
            self._highest(versions), [*_MODEL_KEY, "version"], "left_semi"
        )

    def save(
        self, name: str, features: Sequence[str], arrays: Mapping[str, np.ndarray]
    ) -> None:
        """Serialize ``arrays`` and publish them as a single model."""
        row = (name, "", list(features), serialize_arrays(arrays))
        self.publish(
            create_local_dataframe(self._spark, [row], _MODEL_SCHEMA), step=name
        )

    def load(self, name: str) -> dict[str, np.ndarray] | None:
        """Load the arrays of a model's latest version; warn and return None if unpublished."""
        versions = self.versions().filter(F.col("model_name") == name)
        latest_row = versions.orderBy(F.desc("version")).select("payload").first()
        if latest_row is None:
            logger.warning("model %s has not been published", name)
            return None
        return from_bytes(latest_row.payload)

    @staticmethod
    def _highest(versions: DataFrame) -> DataFrame:
        return versions.groupBy(*_MODEL_KEY).agg(F.max("version").alias("version"))
