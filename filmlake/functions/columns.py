"""Business rules as column expressions: buckets, dates, genre text and money ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Budget bucket upper bounds (exclusive), in dollars, and their labels.
BUDGET_BUCKETS = (
    (10_000_000, "Low"),
    (50_000_000, "Medium"),
    (150_000_000, "High"),
)
BUDGET_TOP = "Blockbuster"

# Rating bucket upper bounds (exclusive) on vote_average, and their labels.
RATING_BUCKETS = (
    (5.0, "Poor"),
    (7.0, "Average"),
    (8.0, "Good"),
)
RATING_TOP = "Excellent"

UNKNOWN = "Unknown"


def budget_category(budget: Column) -> Column:
    """Null or 0 is Unknown; a value on a threshold belongs to the upper bucket.

    Negative budgets fall below the first bound and are Low.
    """
    expr = F.when(budget.isNull() | (budget == 0), F.lit(UNKNOWN))
    for bound, label in BUDGET_BUCKETS:
        expr = expr.when(budget < bound, F.lit(label))
    return expr.otherwise(F.lit(BUDGET_TOP))


def rating_category(rating: Column) -> Column:
    """Null (or NaN) is Unknown; 0 is Poor; thresholds belong to the upper bucket."""
    expr = F.when(rating.isNull() | F.isnan(rating), F.lit(UNKNOWN))
    for bound, label in RATING_BUCKETS:
        expr = expr.when(rating < bound, F.lit(label))
    return expr.otherwise(F.lit(RATING_TOP))


def parse_release_date(text: Column) -> Column:
    """Year-month-day text with a four-digit year and one- or two-digit month and day.

    Text that is empty, not in that shape or not a real calendar date gives null.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-M-d"))


def decade_label(year: Column) -> Column:
    """1994 gives '1990s'; 2020 gives '2020s'."""
    return F.concat((year - F.pmod(year, F.lit(10))).cast("string"), F.lit("s"))


def genre_text(ids: Column) -> Column:
    """Genre ids joined by ',' in the given order, repeats kept; null when empty or null."""
    joined = F.array_join(ids.cast("array<string>"), ",")
    return F.when(F.size(ids) > 0, joined)


def genre_text_or_empty(ids: Column) -> Column:
    """As :func:`genre_text` but '' for an empty or null list (landing files)."""
    return F.coalesce(F.array_join(ids.cast("array<string>"), ","), F.lit(""))


def genre_tokens(text: Column) -> Column:
    """Distinct integer tokens of a comma-separated genre text; others dropped."""
    parts = F.split(F.coalesce(text, F.lit("")), ",")
    ints = F.transform(parts, lambda p: p.try_cast("int"))
    return F.array_distinct(F.filter(ints, lambda x: x.isNotNull()))


def empty_to_null(text: Column) -> Column:
    """'' becomes null; blanks and other text stay."""
    return F.when(text != "", text)


def profit(revenue: Column, budget: Column) -> Column:
    return revenue - budget


def half_away_div(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) of whole numbers, halves away from zero, exactly.

    Works on ``decimal(38,0)`` and SQL integral division (``div``), so no
    intermediate rounding can move a value across a half.  Null when the
    denominator is 0 or null.  Returns bigint.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(1,0)")
    q = F.call_function("div", F.abs(num) * two + F.abs(den), F.abs(den) * two)
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative & (num != 0), -q).otherwise(q))


def ratio_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator of whole numbers, rounded to ``places``, halves away from zero.

    Null when the denominator is 0 or null.  Returned as a double.
    """
    scale = 10 ** places
    q = half_away_div(numerator.cast("decimal(38,0)") * F.lit(scale).cast("decimal(20,0)"),
                      denominator)
    return q.cast("double") / F.lit(float(scale))


def roi(revenue: Column, budget: Column) -> Column:
    """Gross return multiple revenue / budget to 2 places; null when budget is 0."""
    return ratio_rounded(revenue, budget, 2)


def round_half_even_binary(x: Column, places: int = 2) -> Column:
    """Round a double the way NumPy does: halves to even on the binary value.

    1.015 is stored just below 1.015, so it gives 1.01.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


# Exact means.  A mean is computed in two phases: the aggregate keeps the sum of
# the values as exact whole "units" (value * 10**MEAN_SCALE) and the count of
# non-null values; a projection after the aggregate divides and rounds with
# integral division.  Means skip nulls, include zeros and are null for no values.
MEAN_SCALE = 10


def mean_parts(value: Column, name: str, scale: int = MEAN_SCALE) -> list[Column]:
    """Aggregate expressions holding the exact sum and count for mean ``name``."""
    units = (value.cast(f"decimal(28,{scale})")
             * F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")).cast("decimal(38,0)")
    return [F.sum(units).alias(f"_{name}_sum"), F.count(value).alias(f"_{name}_n")]


def mean_value(name: str, places: int, scale: int = MEAN_SCALE, as_long: bool = False) -> Column:
    """The rounded mean from :func:`mean_parts` columns, as double (or bigint for 0 places)."""
    s = F.col(f"_{name}_sum")
    n = F.col(f"_{name}_n")
    den = n.cast("decimal(38,0)") * F.lit(10 ** (scale - places)).cast("decimal(38,0)")
    q = F.when(n > 0, half_away_div(s, den))
    if as_long:
        return q.cast("bigint").alias(name)
    return (q.cast("double") / F.lit(float(10 ** places))).alias(name)


def mean_columns(names: list[str]) -> list[str]:
    """Helper column names produced by :func:`mean_parts`, to drop afterwards."""
    return [c for n in names for c in (f"_{n}_sum", f"_{n}_n")]
