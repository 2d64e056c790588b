"""Boilerplate lines: drop lines whose template recurs across documents.

Lines are parsed as a log-template tree does it: first by their number of words, then by
their leading words. Words with digits, addresses and the like are variable fields. Below
the leading words a template may also leave one third of the line open, so lines that
differ in a name or a title still meet. A template is a hash, and the tree is a grouping.
In shorter lines two neighbouring words may be open. So little is fixed there that such a
template needs more documents, each with a line that no earlier one has; else a sentence
would go because one much-repeated line begins like it.
Lines of one or two words count too, but numbers and addresses alone only as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed
from parcelwise.llm.columns import columns_but, free_names

# A template is boilerplate when it occurs in this many documents.
MIN_DOCUMENTS = 5
# People write the same short line by themselves, so one of fewer than OPEN_WORDS words must
# also occur in this share of all documents.
SHORT_SHARE = 0.005
# A short line's template with open words needs this many times as many.
OPEN_FACTOR = 10
# Shorter lines need a letter or digit, and a word that is not a variable field to be generalised.
SHORT_WORDS = 3
# In lines of this many words or more, a third may vary; in shorter ones, OPEN_RUN words.
OPEN_WORDS = 9
LEADING_WORDS = 3
OPEN_RUN = 2
SHORT_LEADING_WORDS = 2
VARIABLE_FIELD = r"[^ ]*[0-9@][^ ]*"


def masked_words(line: Column) -> Column:
    """Words of a line, with variable fields as ``<*>``."""
    plain = F.split(F.trim(line), " +")
    masked = F.split(F.trim(F.when(line.rlike("[0-9@]"), F.regexp_replace(line, VARIABLE_FIELD, "<*>")).otherwise(line)), " +")
    fixed = (F.size(masked) >= SHORT_WORDS) | (F.size(F.array_remove(masked, "<*>")) > 0)
    return F.when(fixed, masked).otherwise(plain)


def line_templates(words: Column) -> Column:
    """Hashes of the templates that a line of these words fits."""
    n = F.size(words)
    third = F.floor((n - LEADING_WORDS) / 3).cast("int")
    parts = [
        F.slice(words, LEADING_WORDS + 1, third),
        F.slice(words, F.lit(LEADING_WORDS + 1) + third, third),
        F.slice(words, F.lit(LEADING_WORDS + 1) + 2 * third, n),
    ]
    leading = F.slice(words, 1, LEADING_WORDS)
    opened = [F.xxhash64(F.lit(i), n, leading, *[p for j, p in enumerate(parts) if j != i]) for i in range(3)]
    return F.when(n >= OPEN_WORDS, F.array(*opened)).otherwise(F.array(F.xxhash64(F.lit(-1), n, words)))


def open_templates(words: Column) -> Column:
    """Hashes of a short line's templates that leave neighbouring words after the leading ones open."""
    n = F.size(words)
    first = SHORT_LEADING_WORDS + 1
    starts = F.sequence(F.lit(first), F.greatest(n - OPEN_RUN + 1, F.lit(first)))
    opened = F.transform(starts, lambda i: F.xxhash64(F.lit(-2), n, i, F.slice(words, 1, i - 1), F.slice(words, i + OPEN_RUN, n)))
    return F.when((n >= first) & (n < OPEN_WORDS), opened)


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, short_share: float = SHORT_SHARE) -> DataFrame:
    """Zero-based numbers of the lines to drop, ``lines``, by ``doc_id`` and ``text_key``.

    The document with the least id keeps its lines, so one copy of every text remains.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    widely = short_share * docs.count()
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("doc_id", "text_key", "at", "line", masked_words(F.col("line")).alias("words"))
        # The cheap test comes first, so that few lines are split twice.
        .filter(F.col("line").rlike(r"[\p{L}\p{N}]") | (F.size("words") >= SHORT_WORDS))
    )
    words = F.col("words")
    short = F.size("words") < OPEN_WORDS
    # The line itself is kept only with templates that have open words.
    lines = checkpointed(lines.select("doc_id", "text_key", "at", short.alias("short"), F.explode(F.concat(
        F.transform(line_templates(words), lambda t: F.struct(t.alias("template"), F.lit(None).cast("long").alias("line"))),
        F.coalesce(
            F.transform(open_templates(words), lambda t: F.struct(t.alias("template"), F.xxhash64(words).alias("line"))), F.array()
        ),
    )).alias("found")).select("doc_id", "text_key", "at", "short", "found.*"))
    new_lines = lines.filter("line is not null").groupBy("template", "short", "line").agg(F.min("doc_id").alias("doc_id"))

    def recurring_in(lines: DataFrame, least: int) -> DataFrame:
        return (
            lines.groupBy("template", "short", "doc_id").agg(F.lit(1).alias("one"))
            .groupBy("template", "short").agg(F.count("*").alias("documents"), F.min("doc_id").alias("home"))
            .filter((F.col("documents") >= least) & (~F.col("short") | (F.col("documents") >= widely)))
            .select("template", "home")
        )

    recurring = recurring_in(lines.filter("line is null"), min_documents).unionByName(
        recurring_in(new_lines, OPEN_FACTOR * min_documents)
    )
    return (
        lines.join(recurring, "template").filter("doc_id <> home")
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("at")).alias("lines"))
    )


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose sorted numbers are in ``dropped``."""
    lines = F.split(text, "\n")
    kept_before = lambda i: F.slice(  # the lines between one dropped line and the next
        lines,
        F.when(i == 0, F.lit(1)).otherwise(F.get(dropped, i - 1) + 2),
        F.coalesce(F.get(dropped, i), F.size(lines)) - F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1),
    )
    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), kept_before)), "\n")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, counted_as: str | None = "n_dropped") -> DataFrame:
    """``docs`` with its boilerplate lines taken out of ``text``, and how many in a new column.

    ``docs`` has ``doc_id`` and ``text``; other columns stay, but one with the name of the new
    column is replaced. Without a name for it there is none. A text may become empty; its row
    stays. Null texts stay null, and rows without an id keep all lines. Repeated rows are one document.
    """
    doc_id, text_key, lines = free_names(docs, "line_doc_id", "line_text_key", "dropped_lines")
    found = recurring_lines(docs.select("doc_id", "text"), min_documents).toDF(doc_id, text_key, lines)
    joined = docs.join(found, (F.col("doc_id") == F.col(doc_id)) & (F.xxhash64("text") == F.col(text_key)), "left")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col(lines)))
    counts = [F.coalesce(F.size(lines), F.lit(0)).alias(counted_as)] if counted_as else []
    return joined.withColumn("text", text).select(*columns_but(docs, *[counted_as] * len(counts)), *counts)
