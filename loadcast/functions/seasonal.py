"""Fourier terms of the seasonal model as native column expressions.

For period ``P`` (days) and order ``i`` the terms are ``sin(2*pi*i*d/P)`` and
``cos(2*pi*i*d/P)``, with ``d`` the fractional days since 1970-01-01 read as a
wall-clock time.  Blocks are laid out yearly (order 10), weekly (3), daily (4),
each order giving its sine then its cosine: 34 terms in all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast import config


def block_width(order: int) -> int:
    return 2 * order


def fourier_terms(days: Column, period: float, order: int) -> list[Column]:
    """The ``2*order`` terms of one seasonality, in layout order."""
    terms: list[Column] = []
    for i in range(1, order + 1):
        angle = days * F.lit(2.0 * math.pi * i / period)
        terms.append(F.sin(angle))
        terms.append(F.cos(angle))
    return terms


def all_fourier_terms(days: Column) -> list[Column]:
    terms: list[Column] = []
    for _, period, order in config.SEASONALITIES:
        terms.extend(fourier_terms(days, period, order))
    return terms


def seasonal_components(days: Column, beta: Column, flags: dict[str, Column]) -> dict[str, Column]:
    """Each seasonality's value: its slice of ``beta`` dotted with its Fourier terms.

    ``flags`` maps seasonality name to a boolean column telling whether the model
    has that block; present blocks take consecutive slices of ``beta`` in layout
    order, absent blocks are 0.  Written as unrolled sums so that the whole
    expression stays inside generated code.
    """
    out: dict[str, Column] = {}
    offset = F.lit(0)
    for name, period, order in config.SEASONALITIES:
        flag = flags[name]
        terms = fourier_terms(days, period, order)
        total = None
        for j, term in enumerate(terms):
            coef = F.try_element_at(beta, offset + F.lit(j + 1))
            piece = coef * term
            total = piece if total is None else total + piece
        out[name] = F.when(flag, total).otherwise(F.lit(0.0))
        offset = offset + F.when(flag, F.lit(block_width(order))).otherwise(F.lit(0))
    return out
