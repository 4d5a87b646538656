"""Model evaluation on the holdout period after training."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.naming import alias_columns
from kerbflow.sources.storage import Folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """A model's ``predictions`` on the test set, and a single row of metrics in ``scores``."""

    predictions: DataFrame
    scores: DataFrame

    def report(self, folder: Folder) -> DataFrame:
        """Write the scores to ``folder``, log them, and return the predictions."""
        scores = folder.store(self.scores).first()
        logger.info("%s: %s", folder.path, scores.asDict())
        return self.predictions


def compute_error_metrics(
    train_df: DataFrame, predictions: DataFrame, label_col: str
) -> DataFrame:
    """Compute the mean absolute error of ``predicted_s`` and of a training-median baseline."""
    median = train_df.agg(F.percentile_approx(label_col, 0.5)).scalar()
    return predictions.withColumn("median_s", median).agg(
        *alias_columns(
            test_rows=F.count("*"),
            model_mae_s=F.avg(F.abs(F.col("predicted_s") - F.col(label_col))),
            baseline_mae_s=F.avg(F.abs(F.col("median_s") - F.col(label_col))),
        )
    )
