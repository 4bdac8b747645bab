"""Scale operators against brute-force Python on small inputs built here (ties and skew included)."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillpoint.functions.money import div_round


def _stored(spark, rows, schema):
    import tempfile
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def test_div_round_is_half_away_from_zero(spark):
    cases = [(1005, 1000), (-1005, 1000), (2, 3), (-2, 3), (1, 8), (5, 2), (-5, 2), (123456789, 7), (0, 5), (7, 0)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(div_round("n", "d", 2)).collect()]
    for (n, d), g in zip(cases, got):
        if d == 0:
            assert g is None
        else:
            q = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g == float(q)
