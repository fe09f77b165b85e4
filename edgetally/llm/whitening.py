"""Whitening of embeddings: decorrelated coordinates of equal variance.

Golub-Kahan-Lanczos bidiagonalisation finds the components without ever forming a covariance matrix.
Each step is one pass over the centred vectors X, in which tasks form Xp and then X'(Xp); only sums as
long as one vector reach the driver.  The left vectors u are never stored, as each equals Xp for a
short vector p.  Vectors hold whole numbers (``fixed_point`` makes them), so that sums and means are
exact and do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
LARGEST = 2.0**40
#: A task of a pass goes through so many bytes of vectors, or fewer if cores would be idle.
PASS_BYTES = 64 << 20
#: Singular values below this share of the largest one are rounding noise.
NOISE = 1e-12


@dataclass
class Whitening:
    """Of ``n`` vectors with the exact ``sums``: unit ``components`` (one per row), their ``variances``
    and the ``total`` variance over all dimensions."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def fixed_point(rows: DataFrame, column: str, scale: int, shift: int) -> DataFrame:
    """Replace each entry c of a vector by ``floor(scale * c) + shift``.

    Rows are left out whose vector is null or empty, or holds an entry that is null, not finite or
    beyond 2^40.
    """
    usable = (F.size(column) > 0) & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(shift).cast("long"))
    return rows.where(F.coalesce(usable, F.lit(False))).withColumn(column, whole)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _matrices(vectors: DataFrame, column: str) -> RDD:
    """The vectors as matrices of whole numbers, one for each batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, column)
                yield pa.record_batch([pa.array([len(x)], pa.int64()), pa.array([x.tobytes()], pa.binary())], ["n", "x"])

    packed = vectors.select(column).mapInArrow(run, "n long, x binary").rdd
    return packed.map(lambda row: np.frombuffer(bytes(row.x), np.int64).reshape(row.n, -1))


def _sum(matrices: RDD, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``part`` makes of each matrix."""
    return matrices.map(part).treeReduce(np.add, depth=1 if matrices.getNumPartitions() <= 64 else 2)


def _exact_sums(matrices: RDD) -> list[int]:
    """Sums of each dimension; the halves of each number are summed apart, so that nothing overflows."""
    apart = _sum(matrices, lambda x: np.concatenate([(x % 2**24).sum(0), (x >> 24).sum(0)]))
    return [int(low) + (int(high) << 24) for low, high in zip(*np.split(apart, 2))]


def _centre(n: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean; its whole part first, so that nothing is rounded away."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return lambda x: (x - whole) - rest


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Components of all vectors, or None if there are none.

    ``column`` holds arrays of whole numbers, all of one length, or a ValueError is raised.  There are
    fewer components than asked for if the vectors span fewer dimensions.  Repeated rows count each time.
    """
    n, size, least = vectors.agg(F.count(column), F.max(F.size(column)), F.min(F.size(column))).first()
    if not n:
        return None
    if size != least:
        raise ValueError(f"vectors of {least} to {size} entries")
    # Passes are many and short: small partitions would cost far more than the sums.
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-8 * n * size // PASS_BYTES))
    matrices = _matrices(vectors.coalesce(tasks), column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = _exact_sums(matrices)
        centre = _centre(n, sums)

        def product(p: np.ndarray) -> tuple[float, np.ndarray]:
            """Length of Xp, and X' times Xp scaled to length 1."""

            def part(x: np.ndarray) -> np.ndarray:
                centred = centre(x)
                u = centred @ p
                return np.append(u @ centred, u @ u)

            found = _sum(matrices, part)
            length = float(np.sqrt(found[-1]))
            return length, found[:-1] / length if length else found[:-1]

        total = float(_sum(matrices, lambda x: np.array([np.square(centre(x)).sum()]))[0]) / n
        right, deviations = _bidiagonalise(product, size, components, np.sqrt(total * n))
        return Whitening(n, sums, right, deviations**2 / n, total)
    finally:
        matrices.unpersist()


def _apart(w: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``w`` without its part in the span of the basis; twice, as once leaves rounding errors."""
    for _ in range(2):
        w = w - basis.T @ (basis @ w)
    return w


def _bidiagonalise(product: Callable, size: int, wanted: int, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of X and their right vectors.

    All vectors are kept orthogonal to all earlier ones.  A run that has exhausted its subspace goes on
    from a new direction, so equal singular values are all found.  It ends when the wanted ones have
    converged or all dimensions are used.
    """
    random = np.random.default_rng(0)
    right, left, images, upper = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size)), np.zeros((size, size + 1))
    v = random.normal(size=size)
    for step in range(size):
        v = v / np.linalg.norm(v)
        right = np.vstack([right, v])
        # u = Xp is Xv without its parts along earlier u; those parts follow from X'u, which are known.
        p = v - left.T @ (images @ v)
        length, image = product(p)
        if length <= NOISE * norm:
            length, image, p = 0.0, np.zeros(size), np.zeros(size)
        upper[step, step] = length
        left, images = np.vstack([left, p / (length or 1.0)]), np.vstack([images, image])
        following = _apart(image - length * v, right)
        upper[step, step + 1] = rest = np.linalg.norm(following)
        if rest <= NOISE * norm:
            upper[step, step + 1] = rest = 0.0
            following = _apart(random.normal(size=size), right)
        v = following
        if step + 1 >= wanted and rest:
            outer, values, _ = np.linalg.svd(upper[: step + 1, : step + 1])
            if np.all(rest * np.abs(outer[-1, :wanted]) <= 1e-15 * values[0]):
                break
    used = len(right)
    _, values, inner = np.linalg.svd(upper[:used, :used])
    real = np.flatnonzero(values[:wanted] > NOISE * norm)
    return inner[real] @ right, values[real]


def whiten(vectors: DataFrame, key: str, column: str, model: Whitening) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (a coordinate for each component) of every row.

    Keys may be null or repeat; other columns are ignored.  ``deviation`` is the exact squared distance from the mean times n squared, a decimal of 38 digits.
    """
    centre, scaled = _centre(model.n, model.sums), model.components.T / np.sqrt(model.variances)
    n, sums = model.n, np.array(model.sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, column)
            coordinates = centre(x) @ scaled
            # Python's whole numbers have no bound; numpy's do where they suffice.
            reach = max(max(abs(n * int(x.max()) - s), abs(n * int(x.min()) - s)) for s in model.sums)
            kind = np.int64 if reach**2 * x.shape[1] < 2**63 and n * int(np.abs(x).max()) < 2**63 else object
            apart = x.astype(kind) * n - sums.astype(kind)
            deviation = pa.array([int(d) for d in (apart * apart).sum(1)], pa.decimal128(38, 0))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * coordinates.shape[1])
            found = pa.ListArray.from_arrays(offsets, pa.array(coordinates.reshape(-1)))
            yield pa.record_batch([batch.column(key), deviation, found], [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(run, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    centre, scaled, k = _centre(model.n, model.sums), model.components.T / np.sqrt(model.variances), len(model.variances)

    def part(x: np.ndarray) -> np.ndarray:
        w = centre(x) @ scaled
        return np.append(w.T @ w, w.sum(0))

    found = _sum(_matrices(vectors, column), part) / model.n
    mean = found[k * k :]
    return float(np.abs(found[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0))
