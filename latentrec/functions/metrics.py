"""Prediction error aggregates. Rows with a null prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prediction_error(prediction: Column | str = "prediction") -> Column:
    return F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def rmse(prediction: Column | str = "prediction") -> Column:
    """Compute the root-mean-square error against ``rating``; null if there are no predictions."""
    return F.sqrt(F.avg(F.pow(prediction_error(prediction), 2)))


def pooled_rmse(condition: Column | bool = True) -> Column:
    """Compute the RMSE from the partial aggregates ``n_scored`` and ``squared_error``."""
    total = F.sum(F.when(F.lit(condition), F.col("squared_error")))
    count = F.sum(F.when(F.lit(condition), F.col("n_scored")))
    return F.sqrt(F.try_divide(total, count))
