"""Alternating least squares for many customers and a catalogue that fits in one task's memory.

A product's normal equations are sums over customers, so customer data is not reshuffled: each task
pre-aggregates its customers' contributions to every product's equations, and only those partial
sums are shuffled. The equations match MLlib's ``ALS`` with implicit preferences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.storage.workspace import materialize_as_parquet

CONFIDENCE = 4.0
REG_PARAM = 0.1

_PURCHASES_PER_BATCH = 250_000
_PRODUCTS_PER_PART = 64


class _PurchaseLists(NamedTuple):
    """Concatenated lists of the given ``sizes``; ``partners`` index the opposite factor matrix."""

    sizes: np.ndarray
    partners: np.ndarray
    weights: np.ndarray


def equation_bytes(n_products: int, rank: int) -> int:
    """Return the bytes a task needs to accumulate the normal equations for ``n_products``."""
    return n_products * rank * (rank + 1) * np.dtype(float).itemsize


def fit_als(
    ratings: DataFrame, initial_factors: DataFrame, rank: int, n_iter: int
) -> list[DataFrame]:
    """Return the customer and product ``factors`` after ``n_iter`` iterations (at least one).

    ``ratings`` has one positive ``rating`` per customer and product, and ``initial_factors`` has
    the initial customer ``factors``. Use ``equation_bytes`` to check that the catalogue fits in
    memory; the catalogue size also bounds each customer's purchase list.
    """
    product_ids = np.sort(
        ratings.select("produto_id").distinct().toArrow()["produto_id"].to_numpy()
    )
    purchase = F.struct("produto_id", F.col("rating").cast("float").alias("rating"))
    purchases = ratings.groupBy("cliente_id").agg(
        F.collect_list(purchase).alias("bought")
    )
    purchases = purchases.select("cliente_id", "bought.produto_id", "bought.rating")
    customers = materialize_as_parquet(
        purchases.join(initial_factors, "cliente_id"), "purchases"
    )

    product_factors = None
    for _ in range(n_iter):
        product_factors = _update_product_factors(
            customers, product_ids, product_factors, rank
        )
        customers = customers.drop("factors")

    def compute_customer_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, _, factors in _fit_customer_factors(
            batches, product_ids, product_factors
        ):
            yield pa.record_batch(
                {"cliente_id": rows["cliente_id"], "factors": _to_list_array(factors)}
            )

    product_table = pa.table(
        {"produto_id": product_ids, "factors": _to_list_array(product_factors)}
    )
    return [
        customers.mapInArrow(compute_customer_factors, initial_factors.schema),
        ratings.sparkSession.createDataFrame(product_table),
    ]


def _update_product_factors(
    customers: DataFrame,
    product_ids: np.ndarray,
    product_factors: np.ndarray | None,
    rank: int,
) -> np.ndarray:
    """Run one ALS iteration: solve for the customer factors, then for the new product factors."""

    def accumulate_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(product_ids), rank, rank + 1))
        for _, purchases, factors in _fit_customer_factors(
            batches, product_ids, product_factors
        ):
            order = np.argsort(purchases.partners, kind="stable")
            customer_indices = np.repeat(np.arange(len(factors)), purchases.sizes)[
                order
            ]
            sizes = np.bincount(purchases.partners, minlength=len(product_ids))
            sums += _build_normal_equations(
                _PurchaseLists(sizes, customer_indices, purchases.weights[order]),
                factors,
            )
        for start in range(0, len(product_ids), _PRODUCTS_PER_PART):
            partial_sum = sums[start : start + _PRODUCTS_PER_PART].tobytes()
            yield pa.record_batch({"part": [start], "share": [partial_sum]})

    def solve_block(partial_sums: pa.Table) -> pa.Table:
        sums = sum(
            np.frombuffer(partial_sum.as_buffer())
            for partial_sum in partial_sums["share"]
        )
        factors = _solve_normal_equations(sums.reshape(-1, rank, rank + 1))
        product_indices = partial_sums["part"][0].as_py() + np.arange(len(factors))
        return pa.table({"place": product_indices, "factors": _to_list_array(factors)})

    blocks = customers.mapInArrow(
        accumulate_equations, "part long, share binary"
    ).groupBy("part")
    solutions = blocks.applyInArrow(
        solve_block, "place long, factors array<float>"
    ).toArrow()
    return _to_matrix(solutions.sort_by("place")["factors"].combine_chunks())


def _fit_customer_factors(
    batches: Iterator[pa.RecordBatch],
    product_ids: np.ndarray,
    product_factors: np.ndarray | None,
) -> Iterator[tuple[pa.RecordBatch, _PurchaseLists, np.ndarray]]:
    """Yield customer chunks with purchases and factors (initial if ``product_factors`` is None)."""
    for batch in batches:
        sizes = batch["produto_id"].value_lengths().to_numpy()
        _, starts = np.unique(
            np.cumsum(sizes) // _PURCHASES_PER_BATCH, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            rows = batch.slice(start, end - start)
            product_indices = np.searchsorted(
                product_ids, rows["produto_id"].flatten().to_numpy()
            )
            weights = CONFIDENCE * rows["rating"].flatten().to_numpy().astype(float)
            # Downcast because narrow integer types sort several times faster.
            product_indices = product_indices.astype(
                np.min_scalar_type(len(product_ids))
            )
            purchases = _PurchaseLists(sizes[start:end], product_indices, weights)
            if product_factors is None:
                yield rows, purchases, _to_matrix(rows["factors"])
            else:
                yield rows, purchases, _solve_normal_equations(
                    _build_normal_equations(purchases, product_factors)
                )


def _build_normal_equations(
    purchases: _PurchaseLists, fixed_factors: np.ndarray
) -> np.ndarray:
    """Build each list's normal equations from ``fixed_factors`` as an augmented matrix [A | b]."""
    sizes = purchases.sizes
    rank = fixed_factors.shape[1]
    starts = np.cumsum(sizes) - sizes
    diagonal = np.eye(rank, rank + 1)
    # Every customer-product pair has a baseline confidence of 1; a purchase adds its weight.
    gramian = fixed_factors.T @ fixed_factors @ diagonal
    equations = np.empty((len(sizes), rank, rank + 1))
    for size in np.unique(sizes):
        list_indices = np.flatnonzero(sizes == size)
        entries = starts[list_indices, None] + np.arange(size)
        factors = fixed_factors[purchases.partners[entries]]
        weights = purchases.weights[entries, None]
        augmented = factors.swapaxes(1, 2) @ np.concatenate(
            [weights * factors, 1 + weights], axis=2
        )
        augmented += gramian + REG_PARAM * size * diagonal
        equations[list_indices] = augmented
    return equations


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve the equations, rounding to float32 to match the precision of the stored factors."""
    solutions = np.linalg.solve(equations[..., :-1], equations[..., -1:])[..., 0]
    return solutions.astype(np.float32).astype(float)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().astype(float).reshape(len(lists), -1)


def _to_list_array(factors: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, factors.size + 1, factors.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, factors.astype(np.float32).ravel())
