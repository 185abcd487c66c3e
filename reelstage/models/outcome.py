"""Result type for modelling jobs."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Train/test split date: models train on earlier data and are evaluated on data from this date on.
TEST_START = date(2021, 10, 1)


@dataclass(frozen=True)
class ModelResult:
    """A model's ``predictions``, with held-out ``quality`` metrics for it and a simple baseline."""

    predictions: DataFrame
    quality: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the quality metrics and return the predictions."""
        log.info("Held-out quality of %s: %s", model_name, self.quality)
        return self.predictions
