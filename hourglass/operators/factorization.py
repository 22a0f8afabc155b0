"""Explicit-feedback matrix factorization by alternating least squares, for few products and many users.

Spark ML's ALS sends every user's factors over the network in every iteration.  There
are far fewer products than users, so here only product factors travel: each task holds
its products' ratings together with all ratings of the users behind them, works out
those users' factors from the broadcast product factors, and from them its products' new
factors.  A product with more ratings than a task should take is dealt over several,
whose normal equations are added up.

Several models are fitted in the same passes: one for each left-out fold, whose ratings it
is then tested on, and one on all ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.executor import ship_by_value

ship_by_value(__name__)

#: Products whose normal equations one task holds, 20 kB each at rank 50 and for each model.
PRODUCTS_PER_BLOCK = 2000
#: Ratings whose factors are gathered at once.
GATHERED = 1 << 14
#: Product factors that one pass broadcasts, 200 bytes each at rank 50.  With more products a pass takes fewer models.
FACTORS_PER_PASS = 400_000


def rating_blocks(ratings: DataFrame, rating: str, fold: str | None, split: dict[int, int], blocks: int) -> DataFrame:
    """``block``, ``first``, ``user_id``, ``items``, ``ratings``, ``folds``, ``own``: a user's ratings, in every block that has one.

    ``split`` has the number of blocks of each product that is dealt over several.  ``own``
    marks the ratings that belong to the block, ``first`` the user's first block.
    """
    spark = ratings.sparkSession
    pieces = spark.createDataFrame(list(split.items()), "product_id_index int, _pieces int")
    piece = F.when(F.col("_pieces") > 1, F.pmod(F.xxhash64("user_id"), F.col("_pieces"))).otherwise(0)
    home = F.pmod(F.xxhash64("product_id_index"), F.lit(blocks))
    placed = ratings.join(F.broadcast(pieces), "product_id_index", "left").select(
        "user_id",
        F.struct(
            F.pmod(home + piece, F.lit(blocks)).cast("int").alias("block"),
            F.col("product_id_index").alias("item"),
            F.col(rating).cast("float").alias("rating"),
            (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"),
        ).alias("_r"),
    )
    users = placed.groupBy("user_id").agg(F.array_sort(F.collect_list("_r")).alias("_r"))
    copies = users.select("*", F.explode(F.array_distinct("_r.block")).alias("block"))
    return copies.repartitionById(blocks, F.col("block")).select(
        "block",
        (F.col("block") == F.col("_r.block")[0]).alias("first"),
        "user_id",
        F.col("_r.item").alias("items"),
        F.col("_r.rating").alias("ratings"),
        F.col("_r.fold").alias("folds"),
        F.transform("_r.block", lambda b: b == F.col("block")).alias("own"),
    )


def _solve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of a stack of systems, in double precision."""
    if left.shape[-1] == 1:
        return right / left[..., 0]
    return np.linalg.solve(left, right[..., None].astype(float))[..., 0]


def user_factors(row: np.ndarray, items: np.ndarray, ratings: np.ndarray, users: int, products: np.ndarray, reg: float) -> np.ndarray:
    """Least-squares factors of users 0 to ``users`` - 1, whose ratings come in order of ``row``; NaN without ratings.

    With fewer ratings than factors the system of the ratings is solved, which has the same solution.
    """
    rank = products.shape[1]
    out = np.full((users, rank), np.nan, np.float32)
    sizes = np.bincount(row, minlength=users)
    starts = np.cumsum(sizes) - sizes
    for n in np.unique(sizes[sizes > 0]):
        same = np.flatnonzero(sizes == n)
        for some in np.array_split(same, -(-len(same) * n // GATHERED)) if n < GATHERED else same[:, None]:
            at = starts[some][:, None] + np.arange(n)
            a, r = products[items[at]], ratings[at]
            across = a.transpose(0, 2, 1)
            if n < rank:
                weights = _solve(a @ across + reg * n * np.eye(n), r).astype(np.float32)
                out[some] = (across @ weights[..., None])[..., 0]
            else:
                out[some] = _solve(across @ a + reg * n * np.eye(rank), (across @ r[..., None])[..., 0])
    return out


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """User number within the batch, item, rating, fold and ownership of every rating."""
    lists = [batch.column(name) for name in ("items", "ratings", "folds", "own")]
    row = np.repeat(np.arange(len(batch)), np.diff(lists[0].offsets.to_numpy()))
    return row, *(x.flatten().to_numpy(zero_copy_only=False) for x in lists)


PASS = "model int, items binary, counts binary, equations binary, squares double, tested long"


def _pass(products, reg: float, teach: bool = True, test: bool = True, first: int = 0, rare: np.ndarray | None = None):
    """For each model the normal equations of the block's products, or their solution where no other block has a part.

    ``products`` holds the factors of the models from number ``first`` on; a model leaves out the fold of its number.
    ``rare`` marks products with so few ratings that these are held in place of normal equations.
    Without ``teach`` there are none, without ``test`` no errors of left-out ratings; users that
    neither needs are passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, split = products.value
        models, _, rank = factors.shape
        sums: list[dict[int, np.ndarray]] = [{} for _ in range(models)]
        seldom: list[list[tuple]] = [[] for _ in range(models)]
        squares, tested = np.zeros(models), np.zeros(models, int)
        for batch in batches:
            row, items, ratings, folds, own = _columns(batch)
            for m in range(models):
                known, mine = folds != first + m, factors[m]
                held, taught = own & ~known & test, own & known & teach
                needed = np.zeros(len(batch), bool)
                needed[row[held | taught]] = True
                known &= needed[row]
                users = user_factors(row[known], items[known], ratings[known], len(batch), mine, reg)
                errors = np.einsum("ij,ij->i", users[row[held]], mine[items[held]]) - ratings[held]
                errors = errors[~np.isnan(errors)].astype(float)
                squares[m] += errors @ errors
                tested[m] += len(errors)
                taught = np.flatnonzero(taught)
                if rare is not None:
                    few = taught[rare[items[taught]]]
                    seldom[m].append((items[few], users[row[few]], ratings[few]))
                    taught = taught[~rare[items[taught]]]
                taught = taught[np.argsort(items[taught], kind="stable")]
                found, starts = np.unique(items[taught], return_index=True)
                x = np.column_stack([users[row[taught]], ratings[taught]])
                for item, low, high in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(taught)]):
                    # The matrix and, as its last column, the right-hand side.
                    equations = x[low:high, :rank].T @ x[low:high]
                    known_sum = sums[m].setdefault(item, [0, np.zeros((rank, rank + 1))])
                    known_sum[0] += high - low
                    known_sum[1] += equations
        rows = []
        for m in range(models):
            for whole in (True, False):
                chosen = {i: s for i, s in sums[m].items() if (i not in split) == whole}
                numbers = np.array(list(chosen), np.int64)
                counts = np.array([s[0] for s in chosen.values()], np.int64)
                values = np.array([s[1] for s in chosen.values()]).reshape(-1, rank, rank + 1)
                if whole:
                    values = solve_products(counts, values, reg).astype(np.float32)
                    if seldom[m]:
                        found, sizes, solved = _solve_rare(seldom[m], reg)
                        numbers, counts, values = np.r_[numbers, found], np.r_[counts, sizes], np.r_[values, solved]
                rows.append((first + m, numbers, counts, values, squares[m] * whole, int(tested[m] * whole)))
        yield pa.record_batch(
            [
                pa.array([r[0] for r in rows], pa.int32()),
                *(pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in (1, 2, 3)),
                pa.array([r[4] for r in rows], pa.float64()),
                pa.array([r[5] for r in rows], pa.int64()),
            ],
            ["model", "items", "counts", "equations", "squares", "tested"],
        )

    return run


def _solve_rare(parts: list[tuple], reg: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Products, their numbers of ratings and their factors, from (products, factors of the users, ratings)."""
    items, users, ratings = map(np.concatenate, zip(*parts))
    order = np.argsort(items, kind="stable")
    found, row, sizes = np.unique(items[order], return_inverse=True, return_counts=True)
    return found, sizes, user_factors(row, order, ratings[order], len(found), users, reg)


def solve_products(counts: np.ndarray, equations: np.ndarray, reg: float) -> np.ndarray:
    rank = equations.shape[1]
    return _solve(equations[..., :rank] + reg * counts[:, None, None] * np.eye(rank), equations[..., rank])


def _factors_of_users(products, reg: float):
    """``id`` and ``features`` of the users of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, items, ratings, _, _ = _columns(batch)
            users = user_factors(row, items, ratings, len(batch), products.value, reg)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * users.shape[1]
            yield pa.record_batch([batch.column("user_id"), pa.ListArray.from_arrays(offsets, users.ravel())], ["id", "features"])

    return run


@dataclass
class Factorization:
    """Product factors after each number of iterations asked for, and the ratings to get user factors from."""

    blocks: DataFrame
    reg: float
    products: dict[int, np.ndarray]
    errors: dict[int, list[float]]  # of each left-out fold: root mean squared error

    def factors(self, iterations: int) -> tuple[DataFrame, DataFrame]:
        """(id, features) of all users and of all products."""
        spark, products = self.blocks.sparkSession, self.products[iterations]
        schema = "id int, features array<float>"
        shared = spark.sparkContext.broadcast(products)
        users = self.blocks.filter("first").mapInArrow(_factors_of_users(shared, self.reg), schema)
        known = np.flatnonzero(~np.isnan(products[:, 0])).astype(np.int32)
        offsets = np.arange(len(known) + 1, dtype=np.int32) * products.shape[1]
        features = pa.ListArray.from_arrays(offsets, products[known].ravel())
        items = spark.createDataFrame(pa.table({"id": known, "features": features}), schema)
        return users.persist(StorageLevel.MEMORY_AND_DISK), items


def factorize(
    ratings: DataFrame,
    rating: str,
    counts: dict[int, int],
    rank: int,
    reg: float,
    iterations: list[int],
    seed: int,
    blocks: int,
    fold: str | None = None,
    folds: int = 0,
) -> Factorization:
    """Fits on ``ratings`` (user_id, product_id_index, ``rating``), with ``counts`` ratings per product.

    An iteration solves for the products, then for the users.  With ``folds``, each is also left out once.
    """
    if not counts:
        raise ValueError("no ratings to factorize")
    context = ratings.sparkSession.sparkContext
    many = len(counts) > blocks * PRODUCTS_PER_BLOCK
    blocks = max(blocks, -(-len(counts) // PRODUCTS_PER_BLOCK))
    share = max(1, sum(counts.values()) // (2 * blocks))
    split = {item: min(blocks, -(-n // share)) for item, n in counts.items() if n > share}
    rows = rating_blocks(ratings, rating, fold, split, blocks).persist(StorageLevel.MEMORY_AND_DISK)
    start = np.random.default_rng(seed).standard_normal((max(counts) + 1, rank))
    start /= np.linalg.norm(start, axis=1, keepdims=True)
    factors = np.repeat(start[None].astype(np.float32), folds + 1, axis=0)
    result = Factorization(rows, reg, {}, {})
    last = max(iterations)
    rare = np.zeros(len(start), bool) if many else None
    if many:
        rare[[item for item, n in counts.items() if n <= rank and item not in split]] = True
    together = max(1, FACTORS_PER_PASS // len(start))
    for done in range(last + 1 if folds else last):
        test = folds > 0 and done in iterations
        squares, tested = np.zeros(folds + 1), np.zeros(folds + 1)
        for first in range(0, folds + 1, together):
            some = factors[first : first + together]
            shared = context.broadcast((some, frozenset(split)))
            parts = rows.mapInArrow(_pass(shared, reg, done < last, test, first, rare), PASS).collect()
            shared.destroy()
            for p in parts:
                squares[p["model"]] += p["squares"]
                tested[p["model"]] += p["tested"]
            if done < last:
                some[:] = np.nan
                _put_factors(parts, factors, split, reg)
        if test:
            result.errors[done] = [float(np.sqrt(s / n)) if n else float("nan") for s, n in zip(squares[:folds], tested)]
        if done + 1 in iterations:
            result.products[done + 1] = factors[-1].copy()
    return result


def _put_factors(parts: list, factors: np.ndarray, split: dict[int, int], reg: float) -> None:
    """Writes the new product factors of the models in ``parts``; the parts of dealt products are added up first."""
    rank = factors.shape[2]
    sums: dict[tuple[int, int], list] = {}
    for p in parts:
        items, counts = np.frombuffer(p["items"], np.int64), np.frombuffer(p["counts"], np.int64)
        if not len(items):
            continue
        if int(items[0]) not in split:
            factors[p["model"], items] = np.frombuffer(p["equations"], np.float32).reshape(-1, rank)
            continue
        values = np.frombuffer(p["equations"]).reshape(-1, rank, rank + 1)
        for item, n, equations in zip(items.tolist(), counts.tolist(), values):
            known = sums.setdefault((p["model"], item), [0, np.zeros((rank, rank + 1))])
            known[0] += n
            known[1] += equations
    for (model, item), (n, equations) in sums.items():
        factors[model, item] = solve_products(np.array([n]), equations[None], reg)[0]


def best_of(products, k: int):
    """The ``k`` products of highest rating for each user of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, factors = products.value
        count = min(k, len(names))
        step = max(1, (1 << 22) // max(1, len(names)))
        for batch in batches if count else ():
            users = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            for low in range(0, len(batch), step):
                ratings = users[low : low + step] @ factors.T
                best = np.argpartition(-ratings, count - 1, axis=1)[:, :count]
                best.sort(axis=1)
                found = np.take_along_axis(ratings, best, 1)
                order = np.argsort(-found, axis=1, kind="stable")
                best, found = np.take_along_axis(best, order, 1), np.take_along_axis(found, order, 1)
                owner = np.repeat(np.arange(low, low + len(best)), count)
                yield pa.record_batch(
                    [
                        batch.column("value").take(pa.array(owner)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(best))),
                        names.take(pa.array(best.ravel())),
                        pa.array(found.ravel().astype(float)),
                    ],
                    ["username", "rank", "product_id", "rating"],
                )

    return run
