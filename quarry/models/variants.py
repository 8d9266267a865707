"""Several penalised logistic models over the same rows, fitted together.

The models may see different features, have different penalties and leave out different folds. The rows are
packed into compact blocks once and spread over the cluster. Every pass over them gives the slopes of all
models' losses, from which each model takes a quasi-Newton step. Curvatures cost far more than slopes, so only
the first pass and every tenth one measure them. A dozen passes or so fit all models, however many there are.
Tasks send their sums, whose size depends on the number of features alone, and these are added up before they
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_PASSES = 100
_SUMS = "key int, sums binary"
_BLOCK = "width int, place binary, value binary, label binary, fold binary"
_BLOCK_ROWS = 2048
# So many blocks at most make a partition, which a task receives as one batch.
_PARTITION_BLOCKS = 64


@dataclass(frozen=True)
class Variant:
    """A model that sees the features where ``kept`` is true and learns from all folds but ``held_out``.

    Its intercept b0 and coefficients b, for features divided by their standard deviations, minimise the
    mean log loss + l1 * sum(|b|) + l2 * sum(b^2).
    """

    kept: np.ndarray
    l1: float = 0.0
    l2: float = 0.0
    held_out: int = -1


def _chunks(batches) -> Iterator[tuple]:
    """The features of some rows as a matrix, and their further columns."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            part = batch.slice(start, _BLOCK_ROWS)
            flat = part.column(0).flatten().to_numpy(zero_copy_only=False)
            yield flat.reshape(part.num_rows, -1), *(c.to_numpy(zero_copy_only=False)
                                                     for c in part.columns[1:])


def _pack(batches):
    """Blocks that keep only the features that are not 0, with their places."""
    for x, label, fold in _chunks(batches):
        place = np.flatnonzero(x)
        parts = [place.astype(np.int32), x.ravel()[place], label, fold]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.shape[1]], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
            ["width", "place", "value", "label", "fold"])


def _unpack(batches) -> Iterator[tuple]:
    for batch in batches:
        for width, place, value, label, fold in zip(*(c.to_pylist() for c in batch.columns)):
            label = np.frombuffer(label)
            x = np.zeros(len(label) * width)
            x[np.frombuffer(place, np.int32)] = np.frombuffer(value)
            yield x.reshape(len(label), width), label, np.frombuffer(fold, np.int32)


@contextmanager
def packed(rows: DataFrame, features: str, label: str, fold: str | None = None) -> Iterator[DataFrame]:
    """The rows as blocks for ``fit_together``, kept in memory until the context ends.

    ``features`` is an array column without nulls, ``label`` is 0 or 1, and ``fold`` a number from 0.
    """
    narrow = rows.select(features, F.col(label).cast("double"),
                         (F.col(fold) if fold else F.lit(0)).cast("int").alias("_fold"))
    # Rows are far smaller when shuffled than as features, so Spark gives them too few partitions for a fit.
    found = narrow.mapInArrow(_pack, _BLOCK).persist()
    blocks = None
    try:
        count = found.count()
        tasks = min(count, 2 * rows.sparkSession.sparkContext.defaultParallelism)
        blocks = found.repartition(max(1, tasks, -(-count // _PARTITION_BLOCKS))).persist()
        blocks.count()
        found.unpersist()
        yield blocks
    finally:
        found.unpersist()
        if blocks is not None:
            blocks.unpersist()


def _summed(blocks: DataFrame, sums_of) -> dict[int, np.ndarray]:
    """Add up, by key and over all rows, the arrays that ``sums_of`` gives for a block."""
    def totals(pairs):
        out = {}
        for key, sums in pairs:
            out[key] = out[key] + sums if key in out else sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(out), pa.int32()), pa.array([s.tobytes() for s in out.values()], pa.binary())],
            ["key", "sums"])

    def of_blocks(batches):
        yield from totals(p for chunk in _unpack(batches) for p in sums_of(*chunk))

    def of_sums(batches):
        yield from totals((k, np.frombuffer(s)) for b in batches
                          for k, s in zip(*(c.to_pylist() for c in b.columns)))

    added = blocks.mapInArrow(of_blocks, _SUMS).repartition("key").mapInArrow(of_sums, _SUMS)
    return {r["key"]: np.frombuffer(bytes(r["sums"])) for r in added.collect()}  # a few rows a model


def _moments(x, label, fold):
    for f in np.unique(fold):
        own = x[fold == f]
        centre = own.mean(axis=0)
        # Sums of squares around the block's own mean stay exact for features far from 0.
        yield int(f), np.concatenate([[len(own), label[fold == f].sum()], own.sum(axis=0),
                                      ((own - centre) ** 2).sum(axis=0), len(own) * centre ** 2])


def _spread(sums: np.ndarray, ddof: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and standard deviation of every feature, and which ones are constant."""
    n, (total, inner, outer) = sums[0], sums[2:].reshape(3, -1)
    squares = inner + np.maximum(outer - total ** 2 / n, 0)
    constant = squares <= 1e-18 * n * np.maximum(1.0, (total / n) ** 2)
    return total / n, np.sqrt(np.where(constant, 1.0, squares / max(n - ddof, 1))), constant


def _steps(curve: np.ndarray, slope: np.ndarray, at: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """For each model the step s that minimises slope*s + s*curve*s/2 + l1*|at + s|."""
    if not l1.any():
        return -np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
    step, rest, own = np.zeros_like(at), slope.copy(), np.einsum("mii->mi", curve)
    for _ in range(200):  # one coordinate after the other, in all models at once
        most = 0.0
        for j in range(at.shape[1]):
            free = at[:, j] + step[:, j] - rest[:, j] / own[:, j]
            moved = np.sign(free) * np.maximum(np.abs(free) - l1[:, j] / own[:, j], 0) - at[:, j] - step[:, j]
            step[:, j] += moved
            rest += curve[:, :, j] * moved[:, None]
            most = max(most, np.abs(moved).max())
        if most < 1e-11:
            break
    return step


def fit_together(blocks: DataFrame, models: Sequence[Variant],
                 ddof: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients of the models, in the features' own units.

    Standard deviations are those of a model's own rows, with ``ddof`` as in NumPy; features that are constant
    there are left out. A model whose rows lack a label stays at 0.
    """
    count, width = len(models), len(models[0].kept)
    by_fold = _summed(blocks, _moments)
    if not by_fold:
        return np.zeros(count), np.zeros((count, width))
    # All models see the features centred and scaled alike; the penalties make up for the difference.
    mean, scale, _ = _spread(sum(by_fold.values()))
    centre = mean / scale
    held = np.array([m.held_out for m in models])
    n, at = np.ones(count), np.zeros((count, width + 1))  # the first column is the intercept's
    l1, l2, use = np.zeros_like(at), np.zeros_like(at), np.zeros(at.shape, bool)
    for i, m in enumerate(models):
        sums = sum((s for f, s in by_fold.items() if f != m.held_out), np.zeros(2 + 3 * width))
        if 0 < sums[1] < sums[0]:
            n[i], at[i, 0] = sums[0], np.log(sums[1] / (sums[0] - sums[1]))
            _, own, constant = _spread(sums, ddof)
            use[i] = np.concatenate([[True], m.kept & ~constant])
            l1[i, 1:], l2[i, 1:] = m.l1 * own / scale, m.l2 * (own / scale) ** 2

    def losses(at, curved):
        def run(x, label, fold):
            x = np.hstack([np.ones((len(x), 1)), x / scale - centre])
            margin, learns, y = x @ at.T, fold[:, None] != held, label[:, None]
            p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            loss = np.where(learns, np.logaddexp(0, margin) - y * margin, 0).sum(axis=0)
            yield -1, np.concatenate([loss, (np.where(learns, p - y, 0).T @ x).ravel()])
            for i in curved:
                yield i, ((x * (learns[:, i] * p[:, i] * (1 - p[:, i]))[:, None]).T @ x).ravel()
        return run

    def measured(at, curved=()):
        sums = _summed(blocks, losses(at, curved))
        value = sums[-1][:count] / n + (l1 * np.abs(at) + l2 * at ** 2).sum(axis=1)
        slope = sums[-1][count:].reshape(at.shape) / n[:, None] + 2 * l2 * at
        return value, slope * use, sums

    def curvature(sums, source):
        both = use[:, :, None] & use[:, None, :]
        raw = np.stack([sums[s].reshape(width + 1, -1) for s in source]) / n[:, None, None]
        return np.where(both, raw, 0) + np.eye(width + 1) * (2 * l2 + 1e-12 + ~use)[:, None, :]

    # Models that learn from the same rows start with the same curvature.
    source = [int(np.flatnonzero(held == h)[0]) for h in held]
    value, slope, sums = measured(at, sorted(set(source)))
    curve, part = curvature(sums, source), np.ones(count)
    for turn in range(_MOST_PASSES):
        step = _steps(curve, slope, at, l1) * part[:, None] * use
        if np.abs(step).max() < 1e-9:
            break
        again = range(count) if turn % 10 == 3 else ()
        new_value, new_slope, sums = measured(at + step, again)
        change = new_slope - slope
        for i in range(count):
            along = step[i] @ change[i]
            if along > 1e-20:
                bent = curve[i] @ step[i]
                curve[i] += np.outer(change[i], change[i]) / along - np.outer(bent, bent) / (step[i] @ bent)
        better = new_value <= value + 1e-12
        if again:
            fresh = curvature(sums, again)
            curve = np.where(better[:, None, None], fresh, curve)
        at = np.where(better[:, None], at + step, at)
        slope, value = np.where(better[:, None], new_slope, slope), np.where(better, new_value, value)
        part = np.where(better, 1.0, part / 2)  # too far: half the way next time
    return at[:, 0] - (at[:, 1:] * centre).sum(axis=1), at[:, 1:] / scale


def fit_variants(train: DataFrame, features: str, label: str, kept: Sequence[np.ndarray],
                 l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients, in the features' own units, of one model for each mask in ``kept``.

    See ``Variant`` for what a model minimises and ``packed`` for the columns.
    """
    with packed(train, features, label) as blocks:
        return fit_together(blocks, [Variant(mask, l2=l2) for mask in kept])


_MARGINS = "model int, positive boolean, margin double"


def _margins(chunks, intercepts, coefficients, held):
    for x, label, fold in chunks:
        for f in np.unique(fold):
            models, rows = np.flatnonzero((held == f) | (held < 0)).astype(np.int32), fold == f
            # A plain sum for each row: equal rows get equal margins wherever they stand.
            margin = np.einsum("rf,mf->mr", x[rows], coefficients[models]) + intercepts[models, None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(models, margin.shape[1])), pa.array(np.tile(label[rows] == 1, len(models))),
                 pa.array(margin.ravel())], ["model", "positive", "margin"])


def margins(rows: DataFrame, features: str, label: str, intercepts: np.ndarray,
            coefficients: np.ndarray) -> DataFrame:
    """Every row's log odds of label 1 under every model: ``model`` (its number), ``positive``, ``margin``."""
    held = np.full(len(intercepts), -1)
    narrow = rows.select(features, F.col(label).cast("double"), F.lit(0).alias("_fold"))
    return narrow.mapInArrow(lambda b: _margins(_chunks(b), intercepts, coefficients, held), _MARGINS)


def held_out_margins(blocks: DataFrame, models: Sequence[Variant], intercepts: np.ndarray,
                     coefficients: np.ndarray) -> DataFrame:
    """As ``margins``, for the packed rows that each model did not learn from."""
    held = np.array([m.held_out for m in models])
    return blocks.mapInArrow(lambda b: _margins(_unpack(b), intercepts, coefficients, held), _MARGINS)
