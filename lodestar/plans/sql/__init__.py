"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each ``<job>.sql`` file is the remainder of a ``WITH`` statement whose shared common
table expressions are in ``_shared.sql``. ``reference_sql`` joins the two. Tables are
views under their names; statements about documents read the stored gold tables too. The
test suite runs all of them and compares them with the Spark jobs.
"""

from __future__ import annotations

import os
import re

DOCUMENT_TABLES = ("gold_business", "gold_review", "business_docs", "review_docs", "search_docs", "exact_hits")
_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str | None:
    """Full SQL text of a job's reference statement, or None when it has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(os.path.join(_HERE, "_shared.sql"), encoding="utf-8") as f:
        shared = f.read().strip()
    with open(path, encoding="utf-8") as f:
        body = f.read().strip()
    return f"WITH {shared}\n{body}"


def reads_documents(name: str) -> bool:
    """Whether a job's statement needs the stored gold documents beside the raw tables."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return re.search(rf"\b({'|'.join(DOCUMENT_TABLES)})\b", f.read()) is not None
