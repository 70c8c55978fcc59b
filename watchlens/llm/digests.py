"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, types as T


def joined_sha256(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lowercase hex) of each key's texts, joined in order.

    Rows stream through sorted, so the texts of one key need not fit in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        joint = separator.encode()
        for batch in batches:
            for own, part in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if running is not None and own == current:
                    running.update(joint)
                else:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = own, hashlib.sha256()
                running.update(part.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f) for c, f in zip(zip(*done), (batch.schema.types[0], pa.string()))], [key, "sha256"])
                done = []
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([running.hexdigest()])], [key, "sha256"])

    schema = T.StructType([rows.schema[key], T.StructField("sha256", T.StringType())])
    return rows.select(key, order, text).repartition(key).sortWithinPartitions(key, order).mapInArrow(digest, schema)
