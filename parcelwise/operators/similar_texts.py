"""Links between texts that differ by a few typing errors, and progress messages linked to their permits by address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.locations import normalize_address

MAX_EDITS = 2


def similar_texts(left: DataFrame, right: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of ``left.text`` and ``right.other`` at most ``max_edits`` single-character edits apart.

    Both must hold the same numbers in the same order. ``other`` is cut into one segment more
    than there may be edits, so at least one segment stands unchanged in ``text``. These segments
    are the index; where each may stand in ``text`` follows from the edits possible before and
    after it. No pair is lost, and the edit distance is worked out only for texts that share a
    segment. Give each text once. A pair may come several times, with its other columns.
    """
    numbers = lambda column: F.concat_ws("-", F.regexp_extract_all(column, F.lit("[0-9]+"), F.lit(0)))
    start = lambda segment, length: F.floor(segment * length / (max_edits + 1)).cast("int")
    segments = F.explode(F.array(*[F.lit(i) for i in range(max_edits + 1)]))
    length = F.length("other")
    first = start(F.col("segment"), length)
    index = right.withColumn("segment", segments).select(
        *right.columns, numbers("other").alias("numbers"), "segment", length.alias("other_length"),
        F.substr("other", first + 1, start(F.col("segment") + 1, length) - first).alias("part"),
    )
    places = [
        F.struct(F.lit(longer).alias("longer"), F.lit(i).alias("segment"), F.lit(shift).alias("shift"))
        for longer in range(-max_edits, max_edits + 1)  # how much longer text is than other
        for i in range(max_edits + 1)
        for shift in range(max(-i, longer - (max_edits - i)), min(i, longer + (max_edits - i)) + 1)
    ]
    probe = left.withColumn("place", F.explode(F.array(*places))).select(*left.columns, "place.*")
    other_length = F.length("text") - F.col("longer")
    first, stop = start(F.col("segment"), other_length), start(F.col("segment") + 1, other_length)
    probe = probe.withColumns({"other_length": other_length, "first": first + F.col("shift"), "size": stop - first}).filter(
        (F.col("other_length") >= 0) & (F.col("first") >= 0) & (F.col("first") + F.col("size") <= F.length("text"))
    ).select(
        *left.columns, numbers("text").alias("numbers"), "segment", "other_length",
        F.substr("text", F.col("first") + 1, F.col("size")).alias("part"),
    )
    pairs = probe.join(index, ["numbers", "segment", "other_length", "part"])
    edits = F.levenshtein("text", "other", max_edits)
    return pairs.withColumn("edit_distance", edits).filter("edit_distance >= 0").select(*left.columns, *right.columns, "edit_distance")


def status_message_links(messages: DataFrame, permits: DataFrame) -> DataFrame:
    """The permit of each progress message: by number, else by the most similar address.

    ``messages`` are raw and may repeat; ``permits`` has one raw row per permit. Messages whose
    number no permit has are compared by address, each different address once. The permit with
    the fewest edits is linked, of equal ones the least number.
    """
    messages = messages.groupBy("permit_number", "received_at").agg(F.min("address").alias("address"))
    known = permits.select("permit_number")
    by_number = messages.join(known, "permit_number", "left_semi").select(
        "permit_number", "received_at", F.col("permit_number").alias("linked_permit"), F.lit("number").alias("link_kind"),
        F.lit(None).cast("int").alias("edit_distance"),
    )
    lost = messages.join(known, "permit_number", "left_anti").withColumn("text", normalize_address(F.col("address")))
    addresses = permits.select(normalize_address(F.col("address")).alias("other"), "permit_number").filter("other <> ''").groupBy(
        "other"
    ).agg(F.min("permit_number").alias("linked_permit"))
    pairs = similar_texts(lost.select("text").filter("text <> ''").distinct(), addresses)
    nearest = pairs.groupBy("text").agg(F.min(F.struct("edit_distance", "linked_permit")).alias("nearest"))
    by_address = lost.join(nearest, "text", "left").select(
        "permit_number", "received_at", "nearest.linked_permit",
        F.when(F.col("nearest").isNotNull(), "address").otherwise("none").alias("link_kind"), "nearest.edit_distance",
    )
    return by_number.unionByName(by_address)
