"""Broadcast a model to the executors together with its code."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object of bounded size, serialized with cloudpickle.

    A plain broadcast would require the object's class to be installed on every worker.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
