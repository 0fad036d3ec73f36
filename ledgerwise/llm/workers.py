"""State that Python workers keep between the batches and tasks of a job."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession


def share(spark: SparkSession, data: Any) -> Broadcast:
    """Broadcast ``data`` with room for what each worker builds from it.

    ``data`` must consist of plain Python and numpy values and be of a size
    that does not grow with the corpus.
    """
    return spark.sparkContext.broadcast({"data": data, "built": {}})


def built(shared: Broadcast, build: Callable[[Any], Any]) -> Any:
    """What ``build`` makes of the shared data, made once in each worker."""
    held = shared.value
    if "value" not in held["built"]:
        held["built"]["value"] = build(held["data"])
    return held["built"]["value"]


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
