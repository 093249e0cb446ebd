"""Orthogonal polynomial contrasts for ordered factors."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=None)
def poly_contrasts(k: int) -> tuple[tuple[float, ...], ...]:
    """Contrast rows for a ``k``-level ordered factor, one row per level.

    Column ``j`` (j = 1..k-1) is the degree-``j`` polynomial in the level
    number, orthogonal to all lower degrees over the ``k`` levels, with unit
    sum of squares and a positive leading coefficient.  Computed from a QR
    factorisation of the centred Vandermonde matrix.
    """
    levels = np.arange(1, k + 1, dtype="float64")
    vander = np.vander(levels - levels.mean(), k, increasing=True)
    q, r = np.linalg.qr(vander)
    q = q * np.sign(np.diag(r))
    return tuple(tuple(float(v) for v in row[1:]) for row in q)


def contrast_row(level: Column, k: int) -> Column:
    """The ``k-1`` contrasts of ``level`` (1-based) as an array<double>."""
    table = F.array(*[F.array(*[F.lit(v) for v in row]) for row in poly_contrasts(k)])
    return F.element_at(table, level.cast("int"))


def calendar_design(date: Column) -> list[Column]:
    """Lasso regressors for a date: day trend, 6 weekday and 11 month contrasts."""
    return [
        F.unix_date(date).cast("double").alias("trend"),
        contrast_row(F.dayofweek(date), 7).alias("wday_poly"),
        contrast_row(F.month(date), 12).alias("month_poly"),
    ]
