"""Write small hand-built tables as Parquet files, laid out like the real inputs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
    "date": pa.date32(), "timestamp_ntz": pa.timestamp("us"), "boolean": pa.bool_(),
}


def write(folder: str, name: str, schema: str, rows: list[tuple]) -> None:
    fields = [f.strip().split(" ") for f in schema.split(",")]
    arrow_schema = pa.schema([(n, _TYPES[t]) for n, t in fields])
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table({n: pa.array(list(c), type=arrow_schema.field(n).type) for (n, _), c in zip(fields, cols)},
                     schema=arrow_schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
