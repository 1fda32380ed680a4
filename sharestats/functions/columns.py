"""Band names, defaults and the column expressions every report uses.

All expressions are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four age bands, youngest first, as they appear in column names.
BANDS: tuple[str, ...] = ("0_18", "19_35", "36_60", "61_plus")

# Short names of the imputed band columns, in band order.
IMPUTED_NAMES: dict[str, str] = {"0_18": "a0", "19_35": "a19", "36_60": "a36", "61_plus": "a61"}

# The five diseases the focus reports cover, exact names as stored.
FOCUS_DISEASES: tuple[str, ...] = ("Malaria", "Diabetes", "HIV/AIDS", "Tuberculosis", "COVID-19")
# The disease whose yearly child share the trend reports follow.
TREND_DISEASE = "Malaria"

# The analysis window: reference years 2010 to 2020, both included.
YEARS: tuple[int, int] = (2010, 2020)

# The two cohorts compared in the gender reports.
COHORTS: tuple[str, str] = ("Male", "Female")

# Columns of the natural key of a record.
NATURAL_KEY: tuple[str, ...] = ("country_id", "disease_id", "year", "gender")


def raw_band(band: str) -> str:
    return f"ages_{band}_pct"


def norm_band(band: str) -> str:
    return f"norm_{band}_pct"


def orig_band(band: str) -> str:
    return f"orig_{band}_pct"


def raw_bands(bands: Sequence[str] = BANDS) -> list[str]:
    return [raw_band(b) for b in bands]


def norm_bands(bands: Sequence[str] = BANDS) -> list[str]:
    return [norm_band(b) for b in bands]


def nan_to_null(name: str) -> Column:
    """The column with NaN turned into NULL (NaN passes ``coalesce`` and ``> 0``)."""
    return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)


# Stored band values are short decimals (12.4, 0.145).  Totals and means of
# them are computed in this decimal type, so that a total of exactly 105 is
# 105 and not 105.00000000000001, and a mean of exactly 16.075 rounds up.
EXACT = "decimal(28,10)"


def exact(name: str) -> Column:
    """The stored double as the decimal it was written as (NULL if out of range)."""
    return F.col(name).try_cast(EXACT)


def exact_total(names: Iterable[str]) -> Column:
    """Exact decimal sum of the columns with NULL counted as 0."""
    total = None
    for name in names:
        term = F.coalesce(exact(name), F.lit(0).cast(EXACT))
        total = term if total is None else total + term
    return total


def exact_mean(name: str) -> Column:
    """Exact mean of a column of stored decimals (a decimal)."""
    return F.avg(exact(name))


def strict_total(names: Iterable[str]) -> Column:
    """Sum of the columns; NULL as soon as one of them is NULL."""
    total = None
    for name in names:
        total = F.col(name) if total is None else total + F.col(name)
    return total


def half_up(value: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` uses HALF_UP)."""
    return F.round(value, digits)


def weighted_numerator(weight: str, share: str, where: Column | None = None) -> Column:
    """``sum(weight * share / 100)``; a NULL share adds nothing."""
    term = F.col(weight) * F.col(share) / 100
    if where is not None:
        term = F.when(where, F.coalesce(term, F.lit(0.0))).otherwise(F.lit(0.0))
    return F.sum(term)


def weight_total(weight: str, where: Column | None = None) -> Column:
    """``sum(weight)``, restricted to rows matching ``where`` (others add 0)."""
    term = F.col(weight)
    if where is not None:
        term = F.when(where, term).otherwise(F.lit(0))
    return F.sum(term)


def weighted_share(weight: str, share: str, where: Column | None = None,
                   digits: int | None = 2) -> Column:
    """Percent of the weight that falls into one band.

    ``round(sum(w * p / 100) / sum(w) * 100, digits)``: a row whose share is
    NULL adds nothing to the numerator but keeps its weight in the
    denominator, and a zero denominator gives NULL.
    """
    share_value = F.try_divide(weighted_numerator(weight, share, where),
                               weight_total(weight, where)) * 100
    return share_value if digits is None else half_up(share_value, digits)


def exact_weighted_share(weight: str, share: str, digits: int = 2) -> Column:
    """:func:`weighted_share` for stored (short decimal) shares, in decimal arithmetic.

    ``sum(w * p / 100) / sum(w) * 100`` equals ``sum(w * p) / sum(w)``; with
    ``p`` as the decimal it was written as, a share of exactly 0.145 rounds
    to 0.15 instead of landing on either side of the tie.
    """
    # Rounded by whole-number division: a quotient cut to its last digit first could round up twice.
    total = F.sum(F.col(weight).cast("decimal(19,0)") * exact(share)).cast("decimal(32,10)")
    weights = F.sum(weight).cast("decimal(20,0)")
    steps = (F.abs(total) * F.lit(2 * 10**digits) + F.abs(weights)).cast("decimal(38,10)")
    rounded = F.call_function("div", steps, F.nullif(F.abs(weights) * 2, F.lit(0))) / 10.0**digits
    return rounded * F.signum(total.cast("double")) * F.signum(weights.cast("double"))


def rounded_long(value: Column) -> Column:
    """Round to a whole number, half away from zero, as a bigint."""
    return F.round(value, 0).cast("long")
