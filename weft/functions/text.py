"""Text expressions shared by readers, writers and operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_access_type(col: Column) -> Column:
    """Trim blanks and lower-case; NULL stays NULL."""
    return F.lower(F.trim(col))


def csv_field(col: Column) -> Column:
    """One CSV field as text.

    Quoted (inner quotes doubled) when it holds a comma, a quote, a line
    break, or starts or ends with white space; NULL is an empty bare field.
    """
    text = col.cast("string")
    needs_quotes = text.rlike(r'[,"\r\n]|^\s|\s$')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_line(*cols: Column, sep: str = ",") -> Column:
    """A whole CSV line from several columns."""
    return F.concat_ws(sep, *[csv_field(c) for c in cols])


def words(col: Column) -> Column:
    """Lower-cased words: maximal runs of letters or digits (empty strings removed)."""
    parts = F.split(F.lower(col), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != F.lit(""))
