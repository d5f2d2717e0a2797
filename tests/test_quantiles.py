import bisect
import math
import os

import pytest

from pricelake.operators import silver as S
from pricelake.plans import jobs
from pricelake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{folder} tables are absent")
    got = {r.commodity_name: r for r in jobs.approx_price_quantiles(spark, tables).collect()}
    prices = {}
    for r in S.cleaned_rows(read_table(spark, tables, "bronze_prices")).select("commodity_name", "_price").collect():
        prices.setdefault(r.commodity_name, []).append(r._price)
    assert set(got) == set(prices)
    for name, values in prices.items():
        values.sort()
        n = len(values)
        assert got[name].n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.05, got[name].p05), (0.5, got[name].p50), (0.95, got[name].p95)):
            target = max(1, math.ceil(q * n))
            lo, hi = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert lo <= hi, (name, q, value)
            assert lo - slack <= target <= hi + slack, (name, q, value, target, lo, hi)
