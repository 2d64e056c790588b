"""Feature preparation: imputation, scaling and one-hot encoding as column expressions.

Statistics are fitted with aggregates (one pass for all columns) and applied as literals
in a projection, so applying a fitted transform never shuffles. The exact median avoids
gathering every distinct value on one task: an approximate quantile sketch brackets the
middle ranks, and only the distinct values in the thin slice between are ranked exactly.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank accuracy of the quantile sketch that brackets the median.
SKETCH_ACCURACY = 100_000


def _middle_ranks(n: int) -> tuple[int, int]:
    return (n + 1) // 2, n // 2 + 1


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Median of each column over its non-null values (mean of the two middle values).

    Three passes over ``df`` whatever its size: the counts with sketch quantiles just
    below and above the middle, the counts below each bracket, and the exact ranks of the
    few values inside it. Null for an all-null column.
    """
    if not cols:
        return {}
    delta = 3.0 / SKETCH_ACCURACY
    first = df.agg(*[
        e for c in cols for e in (
            F.count(c).alias(f"n_{c}"),
            F.percentile_approx(c, [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], SKETCH_ACCURACY).alias(f"q_{c}"),
        )
    ]).first()
    out: dict[str, float | None] = {}
    bracket_exprs = []
    for c in cols:
        n = first[f"n_{c}"]
        if not n:
            out[c] = None
            continue
        lo, hi = first[f"q_{c}"]
        bracket_exprs += [
            F.count_if(F.col(c) < F.lit(lo)).alias(f"b_{c}"),
            F.count_if(F.col(c).between(F.lit(lo), F.lit(hi))).alias(f"w_{c}"),
        ]
    second = df.agg(*bracket_exprs).first() if bracket_exprs else None
    for c in cols:
        if c in out:
            continue
        n = first[f"n_{c}"]
        lo, hi = first[f"q_{c}"]
        below, inside = second[f"b_{c}"], second[f"w_{c}"]
        r1, r2 = _middle_ranks(n)
        if below < r1 and r2 <= below + inside:
            counted = (
                df.select(F.col(c).alias("v")).filter(F.col("v").between(F.lit(lo), F.lit(hi)))
                .groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("upto", F.sum("n").over(Window.orderBy("v")) + F.lit(below))
            )
            holds = [(F.col("upto") >= r) & (F.col("upto") - F.col("n") < r) for r in (r1, r2)]
            middle = counted.agg(*[F.max(F.when(h, F.col("v"))) for h in holds]).first()
            out[c] = (float(middle[0]) + float(middle[1])) / 2
        else:
            out[c] = df.agg(F.median(c)).first()[0]
    return out


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_medians(df, [col])[col]


def category_counts(df: DataFrame, cols: list[str]) -> dict[str, list[tuple[object, int]]]:
    """Per column: ``(value, rows)`` for every distinct non-null value, in ascending value order.

    One grouped count per column, combined map-side; only one row per distinct value
    reaches the driver, so this is for columns of bounded cardinality (codes, ids, wards).
    """
    out = {}
    for c in cols:
        rows = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).orderBy(c).collect()
        out[c] = [(r[c], r["n"]) for r in rows]
    return out


def modes_from_counts(counts: dict[str, list[tuple[object, int]]]) -> dict[str, object]:
    """Most frequent value per column; ties go to the smallest value. None for no values."""
    out = {}
    for c, pairs in counts.items():
        best = None
        for value, n in pairs:
            if best is None or n > best[1]:
                best = (value, n)
        out[c] = None if best is None else best[0]
    return out


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest value."""
    return modes_from_counts(category_counts(df, cols))


def fit_categories(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Distinct non-null values of each column in ascending order (text by bytes, numbers numerically)."""
    return {c: [v for v, _ in pairs] for c, pairs in category_counts(df, cols).items()}


def fill_values(df: DataFrame, values: dict[str, object], suffix: str = "") -> DataFrame:
    """Replace nulls with fitted values, into ``col + suffix`` (in place when empty)."""
    return df.withColumns({f"{c}{suffix}": F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def require_fitted(values: dict[str, object], what: str) -> dict[str, object]:
    empty = [c for c, v in values.items() if v is None]
    if empty:
        raise ValueError(f"{what}: no non-null value to fit in {empty}")
    return values


def impute_median(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Fill nulls with each column's median over ``fit_on`` (default: ``df``)."""
    medians = require_fitted(exact_medians(fit_on if fit_on is not None else df, cols), "median imputation")
    return fill_values(df, medians, suffix)


def impute_mode(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Fill nulls with each column's most frequent value over ``fit_on`` (default: ``df``)."""
    modes = require_fitted(fit_modes(fit_on if fit_on is not None else df, cols), "mode imputation")
    return fill_values(df, modes, suffix)


def fit_standardizer(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column; a zero deviation becomes 1."""
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in cols:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], sd if sd and not math.isclose(sd, 0.0, abs_tol=1e-12) else 1.0)
    return out


def standardize(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score each column with its mean and population deviation (scikit-learn's convention)."""
    stats = fit_standardizer(fit_on if fit_on is not None else df, cols)
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def category_index(value: Column | str, categories: list) -> Column:
    """1-based position of ``value`` among the fitted categories; 0 when unseen or null."""
    value = F.col(value) if isinstance(value, str) else value
    if not categories:
        return F.lit(0)
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in categories]), value).cast("int"), F.lit(0))


def one_hot_from_index(index: Column | str, size: int) -> Column:
    """0/1 indicators of length ``size`` with a 1 at the 1-based ``index`` (none when it is 0).

    Built as zeros before the position, a one, and zeros after it, which is a few array
    copies per row instead of one comparison per indicator.
    """
    index = F.col(index) if isinstance(index, str) else index
    if size == 0:
        return F.array().cast("array<double>")
    zeros = F.array_repeat(F.lit(0.0), F.lit(size))
    hot = F.concat(
        F.array_repeat(F.lit(0.0), index - F.lit(1)),
        F.array(F.lit(1.0)),
        F.array_repeat(F.lit(0.0), F.lit(size) - index),
    )
    return F.when(index == F.lit(0), zeros).otherwise(hot)


def one_hot(df: DataFrame, col: str, categories: list, out: str) -> DataFrame:
    """Add ``out``: 0/1 indicators, one per fitted category in order; unseen or null gives all zeros."""
    tmp = f"_{out}_index"
    return (df.withColumn(tmp, category_index(col, categories))
            .withColumn(out, one_hot_from_index(tmp, len(categories))).drop(tmp))


class FeatureMatrix:
    """Fitted feature preparation: numeric medians, categorical modes and category lists."""

    def __init__(self, numeric: list[str], categorical: list[str], medians: dict, modes: dict, categories: dict):
        self.numeric = numeric
        self.categorical = categorical
        self.medians = medians
        self.modes = modes
        self.categories = categories

    @classmethod
    def fit(cls, df: DataFrame, numeric: list[str], categorical: list[str]) -> "FeatureMatrix":
        medians = require_fitted(exact_medians(df, numeric), "median imputation")
        counts = category_counts(df, categorical)
        modes = require_fitted(modes_from_counts(counts), "mode imputation")
        categories = {c: [v for v, _ in pairs] for c, pairs in counts.items()}
        return cls(numeric, categorical, medians, modes, categories)

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.categories.values())

    def numbers(self) -> list[Column]:
        """The imputed numbers."""
        return [F.coalesce(F.col(c), F.lit(self.medians[c])).cast("double") for c in self.numeric]

    def positions(self) -> list[Column]:
        """The 1-based position of each mode-filled category in its one-hot block; 0 when unseen."""
        return [category_index(F.coalesce(F.col(c), F.lit(self.modes[c])), self.categories[c]) for c in self.categorical]

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add ``out`` (ARRAY<DOUBLE>): imputed numbers, then one-hot blocks of the mode-filled categories.

        Each category's position is computed once per row into a helper column, so the
        one-hot blocks cost one comparison per indicator.
        """
        idx = {c: f"_idx_{c}" for c in self.categorical}
        indexed = df.withColumns(dict(zip(idx.values(), self.positions())))
        nums = F.array(*self.numbers())
        blocks = [one_hot_from_index(idx[c], len(self.categories[c])) for c in self.categorical]
        return indexed.withColumn(out, F.concat(nums, *blocks)).drop(*idx.values())

    def to_json(self) -> str:
        return json.dumps({k: getattr(self, k) for k in ("numeric", "categorical", "medians", "modes", "categories")})

    @classmethod
    def from_json(cls, text: str) -> "FeatureMatrix":
        return cls(**json.loads(text))
