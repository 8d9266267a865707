"""Jobs whose result is an estimate, a display form or a fitted model, checked against
brute-force versions computed here: exact aggregates in DuckDB, text forms and feature vectors in
plain Python, and the elastic-net optimum by coordinate descent in NumPy."""

import bisect
import datetime
import decimal
import os

import numpy as np
import pytest

from quarry.plans import bank, companies, listings
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]


def _tables(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def _positions(sorted_values, value):
    """1-based positions a value occupies in an ascending list (ties span several)."""
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    return lo + 1, hi


@pytest.mark.parametrize("folder", FOLDERS)
def test_balance_deciles_within_rank_error(spark, data_root, folder):
    tables = _tables(data_root, folder)
    balances = sorted(b for (b,) in duck(
        tables, "SELECT any_value(balance) FROM bank_calls WHERE balance IS NOT NULL "
                "GROUP BY call_id"))
    n = len(balances)
    got = bank.approx_balance_quantiles(spark, tables).collect()
    assert sorted(round(r["q"], 6) for r in got) == [round(q / 10, 6) for q in range(1, 10)]
    for r in got:
        first, last = _positions(balances, r["balance"])
        assert first <= last, f"{r['balance']} is not an input balance"
        closest = min(max(r["q"] * n, first), last)
        assert abs(closest - r["q"] * n) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_price_within_rank_error(spark, data_root, folder):
    tables = _tables(data_root, folder)
    latest = duck(tables, """
        SELECT lower(trim(location)), price FROM (
          SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC) AS rn
          FROM listings) WHERE rn = 1 AND price IS NOT NULL""")
    prices = {}
    for location, price in latest:
        prices.setdefault(location, []).append(price)
    got = {r["location"]: r for r in listings.approx_listing_price_median(spark, tables).collect()}
    assert set(got) == set(prices)
    for location, values in prices.items():
        values.sort()
        n = len(values)
        row = got[location]
        assert row["n_priced"] == n
        first, last = _positions(values, row["median_price"])
        assert first <= last
        closest = min(max(n / 2, first), last)
        assert abs(closest - n / 2) <= 0.01 * n + 1


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        s = format(decimal.Decimal(repr(v)), "f")
        if "." not in s:
            return s + ".0"
        s = s.rstrip("0")
        return s + "0" if s.endswith(".") else s
    if isinstance(v, datetime.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return v


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_transposed_matches_python(spark, data_root, folder):
    tables = _tables(data_root, folder)
    columns = [c for (c,) in duck(tables, "SELECT column_name FROM (DESCRIBE listings)")]
    first = duck(tables, "SELECT * FROM listings ORDER BY listing_id, updated_at LIMIT 5")
    want = []
    for i, name in enumerate(columns):
        cells = [_text(row[i]) for row in first] + [None] * (5 - len(first))
        want.append((i + 1, name, *cells))
    got = [tuple(r) for r in listings.preview_transposed(spark, tables).collect()]
    assert sorted(got) == sorted(want)


def _elastic_net(x, y, lam, alpha, sweeps=20000):
    """Coordinate descent on standardised data; coefficients in original units."""
    mx, sx = x.mean(axis=0), x.std(axis=0)
    my, sy = y.mean(), y.std()
    xs, ys = (x - mx) / sx, (y - my) / sy
    n, k = xs.shape
    b = np.zeros(k)
    for _ in range(sweeps):
        previous = b.copy()
        for j in range(k):
            residual = ys - xs @ b + xs[:, j] * b[j]
            rho = xs[:, j] @ residual / n
            b[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / (
                xs[:, j] @ xs[:, j] / n + lam * (1 - alpha))
        if np.max(np.abs(b - previous)) < 1e-14:
            break
    return b * sy / sx


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_sorted_coefficients_reach_the_optimum(spark, data_root, folder):
    tables = _tables(data_root, folder)
    rows = duck(tables, f"""
        SELECT rank, revenue_musd, profit_musd, assets_musd, employees FROM companies
        WHERE employees IS NOT NULL AND rank IS NOT NULL AND revenue_musd IS NOT NULL
          AND profit_musd IS NOT NULL AND assets_musd IS NOT NULL
          AND ('0x' || substr(md5('42:' || entry_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7""")
    data = np.array(rows, dtype=float)
    optimum = dict(zip(companies.MEASURES, _elastic_net(data[:, :4], data[:, 4],
                                                         0.3 / data[:, 4].std(), 0.8)))
    got = companies.company_sorted_coefficients(spark, tables).collect()
    assert [r["position"] for r in got] == [1, 2, 3, 4]
    assert [r["coefficient"] for r in got] == sorted(r["coefficient"] for r in got)
    scale = max(abs(v) for v in optimum.values())
    for r in got:
        assert r["coefficient"] == pytest.approx(optimum[r["feature"]], rel=1e-3, abs=1e-6 * scale)
