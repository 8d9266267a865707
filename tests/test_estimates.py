"""Fits whose results are checked against plain NumPy versions: price estimates and flower clusters."""

import os

import numpy as np
import pytest

from quarry.plans import flowers, listings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_estimates_are_the_least_squares_fit(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r["listing_id"]: r for r in listings.listing_price_estimate(spark, tables).collect()}
    rows = [r for r in listings.listing_latest_version(spark, tables).collect()
            if (r["price"] or 0) > 0 and (r["size_sqft"] or 0) > 0
            and r["bedrooms"] is not None and r["bathrooms"] is not None]
    assert set(got) == {r["listing_id"] for r in rows} and rows
    names = [got[r["listing_id"]]["town"] for r in rows]
    towns = {t: i for i, t in enumerate(dict.fromkeys(names))}
    x = np.zeros((len(rows), len(towns) + 3))
    x[np.arange(len(rows)), [towns[t] for t in names]] = 1
    x[:, -3:] = [[np.log(r["size_sqft"]), r["bedrooms"], r["bathrooms"]] for r in rows]
    y = np.log([r["price"] for r in rows])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.log([got[r["listing_id"]]["expected_price"] for r in rows]) == pytest.approx(fitted, abs=1e-6)
    assert np.log([got[r["listing_id"]]["price_ratio"] for r in rows]) == pytest.approx(y - fitted, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_are_tight(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = flowers.flower_clusters(spark, tables).collect()
    points = {r["sample_id"]: [r[c] for c in flowers.MEASURES] for r in
              spark.read.parquet(tables + "/flowers.parquet").dropna(subset=flowers.MEASURES).collect()}
    assert {r["sample_id"] for r in rows} == set(points) and len(rows) == len(points)
    x = np.array([points[r["sample_id"]] for r in rows], dtype=float)
    own = np.array([r["cluster"] for r in rows])

    def spread(labels):
        centres = np.array([x[labels == k].mean(axis=0) for k in np.unique(labels)])
        squares = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        return squares, centres

    squares, _ = spread(own)
    assert (squares.argmin(axis=1) != own).sum() <= max(1, len(x) // 100)
    cost = squares[np.arange(len(x)), own].sum()
    rng, least = np.random.default_rng(4), np.inf
    for _ in range(30):
        centres = x[rng.choice(len(x), 3, replace=False)]
        for _ in range(50):
            labels = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            _, centres = spread(labels)
        least = min(least, ((x[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum())
    assert cost <= 1.05 * least
