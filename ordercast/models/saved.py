"""Save and load fitted models along with their input column names."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from ordercast.concurrency import run_concurrently
from ordercast.models.classifiers import (
    BoostedClassifier,
    Classifier,
    LogisticClassifier,
)
from ordercast.models.forecaster import Forecaster
from ordercast.models.linear import LinearModel
from ordercast.sources import folders

Model = Classifier | LinearModel

CLASSIFIER = "classifier"
DAY_MODEL = "day_model"


class ModelStore:
    """Stores models by name under ``models`` in the output directory.

    A model's JSON metadata is written last, so a partially saved model is treated as missing.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = f"{folders.resolve_output_folder(spark, output_dir)}/models"

    def _description(self, name: str) -> str:
        return f"{self.root}/{name}/description"

    def has(self, name: str) -> bool:
        return folders.is_complete(self.spark, self._description(name))

    def save(self, name: str, model: Model) -> None:
        """Save a model, overwriting any existing model with the same name."""
        match model:
            case BoostedClassifier():
                model.trees.write().session(self.spark).overwrite().save(
                    f"{self.root}/{name}"
                )
                metadata = {"kind": "boosted", "inputs": model.inputs}
            case LogisticClassifier():
                metadata = {"kind": "logistic", **asdict(model.log_odds)}
            case _:
                metadata = {"kind": "linear", **asdict(model)}
        metadata_df = self.spark.range(1, numPartitions=1).select(
            lit(json.dumps(metadata))
        )
        folders.create_overwrite_writer(metadata_df).text(self._description(name))

    def load(self, name: str) -> Model:
        if not self.has(name):
            raise FileNotFoundError(f"no complete model in {self.root}/{name}")
        metadata = json.loads(
            self.spark.read.text(self._description(name)).first().value
        )
        match metadata.pop("kind"):
            case "boosted":
                reader = GBTClassificationModel.read().session(self.spark)
                gbt_model = reader.load(f"{self.root}/{name}")
                return BoostedClassifier(tuple(metadata["inputs"]), gbt_model)
            case "logistic":
                return LogisticClassifier(LinearModel(**metadata))
            case _:
                return LinearModel(**metadata)

    def fetch(self, name: str, fit_fn: Callable[[], Model]) -> Model:
        """Load the model if it exists; otherwise call ``fit_fn`` and save and return the result."""
        if self.has(name):
            return self.load(name)
        model = fit_fn()
        self.save(name, model)
        return model

    def save_forecaster(self, forecaster: Forecaster) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.save(CLASSIFIER, forecaster.classifier),
                lambda: self.save(DAY_MODEL, forecaster.day_model),
            ],
        )

    def load_forecaster(self) -> Forecaster:
        return Forecaster(self.load(CLASSIFIER), self.load(DAY_MODEL))
