"""Pieces of DuckDB reference SQL shared by several queries.

DuckDB divides decimals in floating point, so a mean rounded half-up to cents
is computed from integer cents: ``(2 * cents + n) // (2 * n)`` for a
non-negative total.
"""


def avg_cents(total: str, count: str) -> str:
    """SQL for ``total / count`` rounded half-up to cents as DECIMAL(18,2); NULL when count is 0."""
    cents = f"CAST(ROUND(({total}) * 100) AS HUGEINT)"
    n = f"NULLIF(({count}), 0)"
    return (
        f"CAST(CAST(CASE WHEN {cents} >= 0 THEN (2 * {cents} + {n}) // (2 * {n})"
        f" ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"
    )
