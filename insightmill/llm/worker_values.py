"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerValue[T]:
    """A broadcast object pickled along with its class. Each worker deserializes it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """The worker-local copy, deserialized on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
