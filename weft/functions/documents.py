"""Column rules for person documents: id ordering and award years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_ID = r"^[0-9]+$"


def id_order_key(id_col: Column) -> Column:
    """Sort key for mixed ids: decimal numbers first by value, then the rest by text.

    A struct compares field by field, so ``min``/``max``/``orderBy`` over it
    give the id order without any Python comparator.
    """
    is_number = id_col.rlike(DECIMAL_ID)
    return F.struct(F.when(is_number, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
                    F.when(is_number, id_col.try_cast("decimal(38,0)")).alias("num"),
                    id_col.alias("text"))


def award_year(year_text: Column) -> Column:
    """An award year: the trimmed text as an integer when it is all digits, else NULL."""
    trimmed = F.trim(year_text)
    return F.when(trimmed.rlike(DECIMAL_ID), trimmed.try_cast("int"))


def is_bad_year(year_text: Column) -> Column:
    """Whether a stored award year is not all digits (NULL is no bad year)."""
    return F.coalesce(~F.trim(year_text).rlike(DECIMAL_ID), F.lit(False))


def typed_awards(awards: Column) -> Column:
    """Awards with integer years; element order kept, NULL and empty lists kept."""
    return F.transform(awards, lambda a: F.struct(a["award"].alias("award"),
                                                  award_year(a["year"]).alias("year"),
                                                  a["by"].alias("by")))


def is_true(cond: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone.

    The instant's whole days since 1970-01-01 (floored, so earlier instants
    work too) give a DATE, whose year does not depend on any time zone.
    """
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_from_unix_date(days))
