"""Column expressions for rendering documents, blocks and excerpts.

All of these are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so NaN never passes a comparison."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def fmt_double(c: str | Column) -> Column:
    """Shortest round-trip decimal text of a double, always with a decimal point.

    Spark prints very small or large doubles in scientific notation; those go through a
    decimal cast (which starts from the same shortest digits) with trailing zeros cut.
    """
    c = col(c)
    plain = c.cast("string")
    as_dec = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    as_dec = F.when(as_dec.endswith("."), F.concat(as_dec, F.lit("0"))).otherwise(as_dec)
    scientific = (F.abs(c) >= F.lit(1e7)) | ((F.abs(c) < F.lit(1e-3)) & (c != F.lit(0.0)))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(F.isnan(c), plain) \
        .when(scientific, F.coalesce(as_dec, plain)) \
        .otherwise(plain)


def or_default(c: str | Column, default: str) -> Column:
    return F.coalesce(col(c), F.lit(default))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def place(city: str | Column, state: str | Column) -> Column:
    """City and state, those neither NULL nor empty, joined by ', '."""
    return F.concat_ws(", ", F.nullif(col(city), F.lit("")), F.nullif(col(state), F.lit("")))


def capitalize(c: str | Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.lit(2147483647))))


def excerpt(c: str | Column, width: int = 300, separator: str = " ") -> Column:
    """One-line excerpt: newlines replaced, cut to ``width`` code points, '...' appended."""
    flat = F.replace(col(c), F.lit("\n"), F.lit(separator))
    return F.concat(F.substring(flat, 1, width), F.lit("..."))


def label(name: str | Column, city: str | Column, state: str | Column) -> Column:
    """Display label 'name (city, state)', NULL when any part is NULL."""
    return F.concat(col(name), F.lit(" ("), col(city), F.lit(", "), col(state), F.lit(")"))


def like_literal(t: str | Column) -> Column:
    """A LIKE pattern for a raw term where '%' and '_' stay wildcards and a backslash is literal."""
    return F.replace(col(t), F.lit("\\"), F.lit("\\\\"))
