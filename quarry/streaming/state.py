"""Finishing a bounded replay of an event-time aggregation.

In append mode a window or session is emitted once the watermark passes its end. When the
input is a finite replay, the last windows never see the watermark move past them; they are
still held, complete, in the query's state store. Reading them with the state data source
and adding them to what was emitted gives the result after the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _operator_id(spark: SparkSession, checkpoint: str, operator_name: str) -> int | None:
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.where(F.col("operatorName") == operator_name).select("operatorId").collect()
    return rows[0]["operatorId"] if rows else None


def open_state(spark: SparkSession, checkpoint: str, operator_name: str) -> DataFrame | None:
    """The rows held by the named stateful operator after the last committed batch.

    Key and value fields are flattened into columns (a name in both appears once).
    """
    op = _operator_id(spark, checkpoint, operator_name)
    if op is None:  # no batch committed yet
        return None
    state = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    key_fields = [f.name for f in state.schema["key"].dataType.fields]
    value_fields = [f.name for f in state.schema["value"].dataType.fields if f.name not in key_fields]
    return state.select(*[F.col(f"key.`{k}`").alias(k) for k in key_fields],
                        *[F.col(f"value.`{v}`").alias(v) for v in value_fields])
