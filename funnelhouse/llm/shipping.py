"""Helpers for sending data to Python workers: broadcasting objects with their code and limiting Arrow batch sizes."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under two blocks of text.
_BATCH_BYTES = 3_700_000


class _PickleByValue:
    """Wrapper that unpickles as its value. Needed because broadcasts use plain pickle, which serializes classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few MB in the DataFrame's session, unless ``BATCH_BYTES_SETTING`` is already set.

    Spark's default suits narrow rows. Several copies of each text batch are held in memory outside the executor heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df
