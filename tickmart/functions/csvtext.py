"""CSV text as column expressions, so parsing and formatting stay in the JVM.

The landing dialect: comma separated, minimal double quoting, ``""`` for a
quote inside a quoted field, no trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its comma (a comma is prepended to the line): either
# a quoted run with doubled quotes inside, or any run of non-commas.
# The runs never give back what they took: a long field would need a deep stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)"'


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted; commas inside quotes kept.

    A line without a quote splits exactly on every comma, which is several
    times cheaper than the quote-aware pattern; only lines holding a quote
    take the pattern and have their fields unquoted.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(quoted, unquote)).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble ``""``."""
    return F.when(
        field.startswith('"'),
        F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"'),
    ).otherwise(field)


def field_at(fields: Column, pos: Column) -> Column:
    """The field at 1-based ``pos`` (0 meaning absent).

    NULL when the position is 0, the line is too short or the field is empty.
    """
    return F.nullif(F.when(pos > 0, F.try_element_at(fields, pos)), F.lit(""))


def quote_minimal(text: Column) -> Column:
    """Quote a field only when it holds a comma, quote or line break."""
    return F.when(
        text.rlike('[,"\r\n]'),
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(text)


def cents_text(x: Column) -> Column:
    """The shortest text of a double already rounded to cents: 5.8, 123.0.

    For such values the shortest round-trip text has at most two decimals,
    so fixed-point with two places, less one trailing zero, is exact.
    NaN and NULL give an empty field; infinities are written ``inf`` and
    ``-inf``, as a float formatter writes them.
    """
    fixed = F.format_string("%.2f", x)
    text = F.regexp_replace(fixed, r"(\.[0-9])0$", "$1")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(""))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(text)
    )


def integer_text(x: Column) -> Column:
    """An integer field; NULL gives an empty field."""
    return F.coalesce(x.cast("string"), F.lit(""))
