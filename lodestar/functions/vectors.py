"""Vector column expressions: dot product, L2 norm and unit scaling, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import col


def dot(a: str | Column, b: str | Column) -> Column:
    """Inner product of two float arrays, summed in double in component order."""
    prods = F.zip_with(col(a), col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def l2_norm(v: str | Column) -> Column:
    """Euclidean length in double; NULL for a NULL vector."""
    v = col(v)
    sq = F.aggregate(v, F.lit(0.0).cast("double"),
                     lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.sqrt(sq))


def unit(v: str | Column, norm: Column | None = None) -> Column:
    """Each component divided by the L2 length, as float; an all-zero vector stays zero."""
    v = col(v)
    n = l2_norm(v) if norm is None else norm
    # The one-element array binds the length, so it isn't computed again for every component.
    scaled = F.transform(F.array(n), lambda length: F.transform(
        v, lambda x: F.when(length > 0, x.cast("double") / length).otherwise(x.cast("double")).cast("float")))[0]
    return F.when(v.isNull(), F.lit(None)).otherwise(scaled)


def collection_of(document_id: str | Column) -> Column:
    """'business', 'review' or 'other' from the document id prefix."""
    d = col(document_id)
    return (F.when(d.startswith("doc_biz_"), F.lit("business"))
            .when(d.startswith("doc_rev_"), F.lit("review"))
            .otherwise(F.lit("other")))
