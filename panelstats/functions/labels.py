"""Column expressions that label, round and combine measures for reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Institution categories of the mix report: an upper-cased name containing
# one of the words gets the label; rules are tried in order and the default
# covers everything else, NULL names included. Accents matter.
INSTITUTION_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("FEDERAL",), "Pública Federal"),
    (("FUNDAÇÃO", "FILANTRÓPICA", "BENEFICENTE"), "Privada sem fins lucrativos"),
)
INSTITUTION_DEFAULT = "Privada com fins lucrativos"

# Short column prefixes for the three institution categories, in report order.
CATEGORY_PREFIXES = (
    ("Pública Federal", "federal"),
    ("Privada sem fins lucrativos", "nonprofit"),
    ("Privada com fins lucrativos", "forprofit"),
)

# School quality bands: inclusive lower bounds, highest first.
QUALITY_BANDS: tuple[tuple[float, str], ...] = (
    (6.0, "Excelente"),
    (5.0, "Boa"),
    (4.0, "Regular"),
)
QUALITY_DEFAULT = "Baixa"

# Direction labels of a change between two periods: up, down, flat.
TREND_LABELS = ("Crescimento", "Declínio", "Estável")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_keywords(
    c: Column | str,
    rules: Sequence[tuple[Sequence[str], str]] = INSTITUTION_RULES,
    default: str = INSTITUTION_DEFAULT,
) -> Column:
    """First rule whose word occurs in the upper-cased text wins."""
    upper = F.upper(_col(c))
    out = None
    for words, label in rules:
        hit = None
        for w in words:
            cond = F.coalesce(upper.contains(w), F.lit(False))
            hit = cond if hit is None else hit | cond
        out = F.when(hit, label) if out is None else out.when(hit, label)
    return F.lit(default) if out is None else out.otherwise(default)


def band(
    c: Column | str,
    thresholds: Sequence[tuple[float, str]] = QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
) -> Column:
    """Label a number by descending inclusive lower bounds."""
    c = _col(c)
    out = None
    for bound, label in thresholds:
        cond = c >= F.lit(bound)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return F.lit(default) if out is None else out.otherwise(default)


def trend(first: Column | str, last: Column | str, labels: Sequence[str] = TREND_LABELS) -> Column:
    """Up, down or flat label from two unrounded values, with no tolerance."""
    first, last = _col(first), _col(last)
    up, down, flat = labels
    return F.when(last > first, up).when(last < first, down).otherwise(flat)


def round_half_up(c: Column | str, digits: int = 3) -> Column:
    """Round to ``digits`` places, halves away from zero, as a double.

    Decimal inputs round exactly. Doubles are scaled first, which rounds the
    way a reader expects for values such as 0.5005.
    """
    c = _col(c)
    scale = 10**digits
    return (F.round(c.cast("double") * F.lit(scale), 0) / F.lit(scale)).cast("double")


# Means are added up exactly, so they don't depend on how rows are spread over tasks and
# a halfway mean always rounds the same way. A double counts as the shortest decimal
# number that stands for it, in one of three sums by its size: the decimal type cannot
# hold small and large numbers at once. Larger ones than the last are added as doubles.
EXACT_SUMS = ((0.0, 1e8, "decimal(28,20)"), (1e8, 1e20, "decimal(28,8)"), (1e20, 1e31, "decimal(31,0)"))


def mean_of(value: Column, exact: Column) -> Column:
    """A mean, change of means or other result as a double and, if it fits one, a decimal number.

    Such pairs can be compared and sorted.
    """
    return F.struct(value.cast("double").alias("value"), exact.cast("decimal(38,20)").alias("exact"))


def exact_mean(c: Column | str, weight: Column | None = None) -> Column:
    """Mean of a double column, from exact sums; NULL without values.

    With a whole-number ``weight`` the values count that often.
    """
    c = _col(c)
    size, times = F.abs(c), F.lit(1) if weight is None else weight
    sums = [F.sum(F.when((size >= low) & (size < high), c.cast(kind)) * times) for low, high, kind in EXACT_SUMS]
    sums.append(F.sum(F.when(size >= EXACT_SUMS[-1][1], c) * times))
    n = F.count(c) if weight is None else F.sum(F.when(c.isNotNull(), weight))
    only_small = reduce(Column.__and__, [total.isNull() for total in sums[1:]])
    exact = F.when(only_small, sums[0] / n)
    total = reduce(Column.__add__, [F.coalesce(part.cast("double"), F.lit(0.0)) for part in sums])
    return F.when(n > 0, mean_of(F.coalesce(exact.cast("double"), total / n), exact))


def exact_change(first: Column | str, last: Column | str) -> Column:
    """The difference of two means."""
    first, last = _col(first), _col(last)
    exact = last["exact"] - first["exact"]
    return mean_of(F.coalesce(exact.cast("double"), last["value"] - first["value"]), exact)


def exact_value(c: Column | str) -> Column:
    """A double column in the form of a mean, to take exact differences."""
    c = _col(c)
    _, high, kind = EXACT_SUMS[0]
    return mean_of(c, F.when(F.abs(c) < high, c.cast(kind)))


def round_exact(mean: Column | str, digits: int = 3) -> Column:
    """Round a mean half away from zero, to a double."""
    mean = _col(mean)
    return F.coalesce(F.round(mean["exact"], digits).cast("double"), F.round(mean["value"], digits))


def mean_rounded(c: Column | str, digits: int = 3) -> Column:
    """Exact mean rounded half away from zero, returned as a double."""
    return round_exact(exact_mean(c), digits)


def mean_double(c: Column | str, weight: Column | None = None) -> Column:
    """Exact mean returned unrounded as a double."""
    return exact_mean(c, weight)["value"]
