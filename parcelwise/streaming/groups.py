"""State kept for groups of keys, so that a stream calls Python once for many keys and not for each."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys are dealt to this many groups. Stored states depend on it, so it must stay as it is.
GROUPS = 1024
STATE = "rows binary"


def group_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int")


def pack(rows: pd.DataFrame, schema: pa.Schema) -> tuple[bytes]:
    """The state that holds ``rows``."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return (sink.getvalue().to_pybytes(),)


def unpack(state: tuple[bytes]) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(state[0])).read_pandas()
