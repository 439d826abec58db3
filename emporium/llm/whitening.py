"""Whitening of embeddings: leading components of their covariance, found without ever forming it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.native import save

STEPS = 64  # grid steps per unit of an embedding's entry
SHIFT = 1_000_000
LARGEST = 2.0**40
BLOCK_BYTES = 1 << 23
SPARE = 8  # search directions beyond the wanted ones


def grid_blocks(vectors: DataFrame, column: str, key: str) -> DataFrame:
    """Put vectors on an integer grid and save them as blocks of rows for fast products.

    Leaves out vectors that are null, or hold an entry that is null, not finite
    or of size 2**40 and more.  One row per block: the length of its vectors
    (dims), their keys and their entries, floor(64 * entry) + 1,000,000.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = batch.column("vector").cast(pa.list_(pa.float64()))
            size = vector.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.concatenate([[0], np.cumsum(size)])
            entries = vector.flatten().to_numpy(zero_copy_only=False)  # a null entry becomes NaN
            bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) < LARGEST))])
            good = (size > 0) & (bad[first[1:]] == bad[first[:-1]])
            for dims in np.unique(size[good]).tolist():
                rows = np.flatnonzero(good & (size == dims))
                step = max(1, BLOCK_BYTES // (8 * dims))
                for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                    grid = np.floor(entries[first[some, None] + np.arange(dims)] * STEPS).astype(np.int64) + SHIFT
                    yield pa.record_batch({
                        "dims": pa.array([dims], pa.int32()),
                        "n": pa.array([len(some)], pa.int64()),
                        "sums": pa.array([grid.sum(axis=0)], pa.list_(pa.int64())),
                        "keys": pa.array([batch.column("key").take(pa.array(some)).to_pylist()], pa.list_(pa.int64())),
                        "x": pa.array([grid.tobytes()], pa.binary()),
                    })

    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(column).alias("vector"))
    schema = "dims int, n long, sums array<bigint>, keys array<bigint>, x binary"
    return save(rows.mapInArrow(blocks, schema), "vectors")


def centre(x: bytes, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors of a block minus the mean of all; the difference is taken in whole numbers."""
    return (n * np.frombuffer(x, np.int64).reshape(-1, len(sums)) - sums) / n


@dataclass
class CentredVectors:
    """Saved blocks of equally long vectors, with their number and exact sums."""

    blocks: DataFrame
    n: int
    sums: np.ndarray

    def products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The covariance times ``vectors``, and its diagonal, in one pass over the blocks.

        Every task adds up its own part; cells are summed by Spark, so that the
        driver gets one row per cell at any number of tasks.
        """
        shape = len(vectors), vectors.shape[1] + 1
        n, sums = self.n, self.sums  # tasks get these alone

        def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for x in batch.column("x"):
                    rows = centre(x.as_py(), n, sums)
                    total[:, :-1] += rows.T @ (rows @ vectors)
                    total[:, -1] += np.einsum("ij,ij->j", rows, rows)
            yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

        cells = self.blocks.select("x").mapInArrow(part, "cell long, value double")
        summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(shape)
        total.flat[summed["cell"].to_numpy()] = summed["value"].to_numpy() / n
        return total[:, :-1], total[:, -1]


def gather(blocks: DataFrame) -> CentredVectors | None:
    """The vectors of the commonest length (the longest of several such), or None without any."""
    lengths = blocks.groupBy("dims").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if lengths is None:
        return None
    blocks = blocks.where(F.col("dims") == lengths.dims)
    sums = blocks.select(F.posexplode("sums").alias("dim", "sum")).groupBy("dim").agg(F.sum("sum").alias("sum")).collect()
    return CentredVectors(blocks, lengths.n, np.array([r["sum"] for r in sorted(sums)], np.int64))


def minres(apply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, tolerance: float, steps: int) -> np.ndarray:
    """Solve one symmetric system per column, all with one common product a step.

    Stops when every residual has shrunk to ``tolerance`` of its start.
    """

    def divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    start = np.linalg.norm(target, axis=0)
    found, w, w_old, v_old = (np.zeros_like(target) for _ in range(4))
    v, left, beta = divide(target, start), start.copy(), np.zeros_like(start)
    c, c_old, s, s_old = np.ones_like(start), np.ones_like(start), np.zeros_like(start), np.zeros_like(start)
    for _ in range(steps):
        new = apply(v)
        alpha = (v * new).sum(axis=0)
        new -= alpha * v + beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        diagonal = c * alpha - c_old * s * beta
        length = np.hypot(diagonal, beta_new)
        w, w_old = divide(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, length), w
        c_old, s_old, c, s = c, s, divide(diagonal, length), divide(beta_new, length)
        found += c * left * w
        left = -s * left
        v_old, v, beta = v, divide(new, beta_new), beta_new
        if (np.abs(left) <= tolerance * start).all():
            break
    return found


def extend_basis(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal directions that ``new`` adds to the orthonormal ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # twice is enough for full precision
        new = new - basis @ (basis.T @ new)
        directions, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = directions[:, sizes > 1e-10]
        if not new.size:
            break
    return new


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], dims: int, count: int, steps: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and unit eigenvectors of a symmetric matrix known by its products only.

    Block Jacobi-Davidson.  A search space gives the best approximations it
    holds (Rayleigh-Ritz); each is corrected by the solution of its projected
    correction equation, found by a few MINRES steps, and the corrections widen
    the space.  Pairs are locked, largest first, once their residual is down to
    rounding errors: dims * 2**-52 of the largest eigenvalue, times ten.
    """
    count = min(count, dims)
    wide = min(dims, 3 * count + 2 * SPARE)  # the space is cut back beyond this width
    draw = np.random.default_rng(11)
    space = np.linalg.qr(draw.standard_normal((dims, min(dims, count + SPARE))))[0]
    image = product(space)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    turn = 0
    while True:
        turn += 1
        inner = space.T @ image
        ritz, turned = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turned = ritz[::-1], turned[:, ::-1]
        space, image = space @ turned, image @ turned
        residual = image - space * ritz
        residual -= locked @ (locked.T @ residual)
        error = np.linalg.norm(residual, axis=0)
        enough = 10 * dims * np.finfo(float).eps * max([*values[:1], ritz[0], 0.0])
        full = locked.shape[1] + space.shape[1] == dims  # the space is whole: only rounding errors are left
        wanted = count - len(values)
        open_pairs = np.flatnonzero(error[:wanted] > enough)
        done = wanted if full or not len(open_pairs) else int(open_pairs[0])
        locked = np.hstack([locked, space[:, :done]])
        values = np.concatenate([values, ritz[:done]])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        wanted -= done
        some = np.flatnonzero(error[done : done + wanted] > enough)
        known = np.hstack([locked, space[:, :wanted]])
        shift = ritz[some]

        def project(t: np.ndarray) -> np.ndarray:
            return t - known @ (known.T @ t)

        def shifted(t: np.ndarray) -> np.ndarray:
            return project(product(t) - shift * t)

        corrections = minres(shifted, project(-residual[:, some]), 0.5**turn, steps)
        if space.shape[1] + len(some) > wide:
            space, image = space[:, : wanted + SPARE], image[:, : wanted + SPARE]
        new = extend_basis(np.hstack([locked, space]), corrections)
        if not new.size:  # no correction leads out of the space: look in fresh directions
            new = extend_basis(np.hstack([locked, space]), draw.standard_normal((dims, SPARE)))
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


def whiten(
    vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 32
) -> DataFrame:
    """Project vectors on the leading components of their covariance, scaled to variance 1.

    Fits on all usable vectors (see ``grid_blocks``) of the commonest length;
    others get no rows.  Repeated rows count and are returned each time; other
    columns are ignored.  Components without variance are left out, so equal
    vectors, or an empty table, give no rows.

    Returns (key, component, n, deviation, whitened, explained, identity_error):
    per vector and component from 1 by falling variance.  ``deviation`` is the
    exact squared distance of n * vector from the sum of all, a decimal(38,0).
    ``explained`` is the component's share of the whole variance,
    ``identity_error`` the largest difference between the covariance of the
    whitened vectors and the identity.
    """
    schema = "key long, deviation decimal(38,0), component int, whitened double"
    data = gather(grid_blocks(vectors, column, key))
    scales = shares = np.zeros(0)
    axes, error = np.zeros((0, 0)), 0.0
    if data is not None:
        values, axes = leading_eigenvectors(lambda v: data.products(v)[0], len(data.sums), components)
        moments, variances = data.products(axes)
        values = (axes * moments).sum(axis=0)
        real = values > 1e-12 * variances.sum()
        axes, shares, scales = axes[:, real], values[real] / variances.sum(), np.sqrt(values[real])
        covariance = axes.T @ moments[:, real] / np.outer(scales, scales)
        error = float(np.abs(covariance - np.eye(len(scales))).max(initial=0))
    if not len(scales):
        empty = vectors.sparkSession.createDataFrame([], schema)
        return _columns(empty, key, 0, F.lit(0.0), 0.0)

    n, sums, count = data.n, data.sums, len(scales)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, x in zip(batch.column("keys"), batch.column("x"), strict=True):
                entries = centre(x.as_py(), n, sums)
                whitened = entries @ (axes / scales)
                deviation = squared_deviations(x.as_py(), n, sums)
                for i in range(0, len(entries), 4096):
                    some = np.repeat(np.arange(i, min(i + 4096, len(entries))), count)
                    yield pa.record_batch({
                        "key": keys.values.take(pa.array(some)),
                        "deviation": deviation.take(pa.array(some)),
                        "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(some) // count),
                        "whitened": whitened[i : i + 4096].ravel(),
                    })

    explained = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("component"))
    return _columns(data.blocks.select("keys", "x").mapInArrow(rows, schema), key, n, explained, error)


def _columns(found: DataFrame, key: str, n: int, explained: Column, error: float) -> DataFrame:
    return found.select(
        F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )


def squared_deviations(x: bytes, n: int, sums: np.ndarray) -> pa.Array:
    """Per vector the sum of (n * x - sums)**2, exact at any size."""
    distance = n * np.frombuffer(x, np.int64).reshape(-1, len(sums)) - sums
    if len(sums) * int(np.abs(distance).max()) ** 2 < 2**63:
        return pa.array((distance**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([str(sum(d * d for d in row)) for row in distance.tolist()]).cast(pa.decimal128(38, 0))
