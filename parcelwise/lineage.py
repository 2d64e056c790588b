"""Cutting lineage: write an intermediate result to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.config import require_checkpoint_dir


# Whether a cached result may have fewer partitions than the shuffle that made it.
COMPACT_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def checkpointed(df: DataFrame, compact: bool = False) -> DataFrame:
    """``df`` materialized in the session's checkpoint folder, with its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs once rather
    than once for the action and again for the write; the cache is released afterwards.
    Lost executors cannot lose the result, since it lives in the shared folder.

    With ``compact`` a small result gets few partitions instead of one for each of the
    session's shuffle partitions, so that many steps on little data don't wait for empty tasks.
    """
    require_checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(COMPACT_CONF)
    if compact:
        conf.set(COMPACT_CONF, "true")
    try:
        cached = df.persist()
    finally:
        conf.set(COMPACT_CONF, before)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
