"""Reading the state that a stream keeps in its checkpoint, as the live table that it stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AGGREGATION, KEYED_FUNCTION = "stateStoreSave", "applyInPandasWithState"


def state_rows(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame:
    """Columns key and value of the stream's ``operator`` after its last finished batch.

    A stream that runs on is not disturbed; what is read has one row per key, however many batches there were.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.filter(F.col("operatorName") == operator).first()["operatorId"]
    return spark.read.format("statestore").option("operatorId", number).load(checkpoint).select("key", "value")
