"""Container for model predictions and evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from casewatch.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Predictions and test-set ``quality`` metrics. A metric is None if the test set is empty."""

    name: str
    predictions: DataFrame
    quality: Mapping[str, float | None]

    def reported(self, folder: str) -> DataFrame:
        """The predictions, after logging their quality and saving it as ``quality.json``."""
        metrics_json = json.dumps(dict(self.quality))
        log.info("%s on held-out rows: %s", self.name, metrics_json)
        Folder(self.predictions.sparkSession, folder).write_text(
            "quality.json", metrics_json
        )
        return self.predictions
