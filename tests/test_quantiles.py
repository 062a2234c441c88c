"""Approximate fee quantiles stay within one percent of the exact rank."""

from __future__ import annotations

import math

from feeledger.functions.domains import canonical_product
from feeledger.plans import catalogue
from feeledger.sources.tables import Tables


def test_quantile_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.product_name: r for r in catalogue.fee_quantiles_by_product(spark, root).collect()}
    sales = Tables(spark, root).sales
    values = {}
    for r in sales.select(canonical_product("product_name").alias("p"), "gross_sales").collect():
        if r.p is not None and r.gross_sales is not None:
            values.setdefault(r.p, []).append(r.gross_sales)
    assert set(got) == set(values)
    for product, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[product].n == n
        for q, value in [(0.5, got[product].median_gross), (0.9, got[product].p90_gross)]:
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == value]
            assert positions, f"{value} does not occur among {product} fees"
            assert min(abs(p - exact) for p in positions) <= 0.01 * n
