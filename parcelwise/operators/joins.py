"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed

# Size under which a lookup table is broadcast to every task, measured on its values as text.
BROADCAST_MAX_BYTES = 32_000_000


def text_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df`` as text, with one separator each."""
    row = F.octet_length(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]))
    return df.agg(F.sum(row + 1)).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_bytes``; otherwise leave the join to Spark.

    The table is written to the checkpoint folder first, so the check and the join read
    what was computed once. Above the limit the join stays a shuffle join, which adaptive
    execution can still split when a key is skewed.
    """
    written = checkpointed(df)
    return F.broadcast(written) if text_bytes(written) <= max_bytes else written
