"""Report text: currency rendering and fixed-width report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 15


def currency(c: Column) -> Column:
    """``$`` then the amount with comma thousands separators and two decimals.

    A negative amount keeps its minus after the dollar sign (``$-50.00``) and NULL renders as
    ``$0.00``. ``format_number`` formats decimals exactly, so no digit is lost however large the
    value.
    """
    return F.concat(F.lit("$"), F.format_number(F.coalesce(c, F.lit(0).cast("decimal(38,2)")), 2))


def pad_right(c: Column, width: int = NAME_WIDTH) -> Column:
    """Pad with spaces on the right to at least ``width`` characters; never truncates.

    NULL counts as empty text. Lengths are counted in characters, not bytes.
    """
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(F.length(text) < width, F.rpad(text, width, " ")).otherwise(text)


def report_line(first: Column, last: Column, amount_text: Column) -> Column:
    """Two padded names and the rendered amount, separated by single spaces."""
    return F.concat_ws(" ", pad_right(first), pad_right(last), amount_text)
