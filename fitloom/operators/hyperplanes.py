"""Random hyperplane LSH (Charikar, STOC 2002) with multi-probe search (Lv et al., VLDB 2007).

A vector's bucket in a hash table is given by the signs of its projections onto that table's hyperplanes. A neighbor
that hashes to a different bucket most likely differs on the planes where the vector has a small margin. Each vector
therefore also probes every bucket reachable by flipping signs whose total margin fits within a budget, which lets one
or two tables match the recall of many.

Buckets that share a hash prefix form a cell, which is the shuffle key. A vector is shuffled once to each cell it
probes, and the probes over the remaining planes run locally within that cell.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from fitloom.functions.vectors import DenseRows, Rows, safe_row_norms

# A table's signs are encoded as a single base-3 integer, which must fit in 64 bits.
MAX_BITS_PER_TABLE = 39
# Integer costs sum identically in every task. The minimum cost limits a probe to five sign flips.
BUDGET, _LEAST_COST, _BARRED = 240, 48, 241
# On a cluster, shuffling a vector to a cell costs about as much as probing this many buckets.
_PROBES_PER_SHUFFLE = 16
_TRIAL_PAIRS, _TRIAL_VECTORS = 20_000, 256
_CANDIDATE_MARGINS = np.linspace(0, 1.5, 16)
# Linear congruential generator (LCG) constants from java.util.Random, so a seed gives the same planes as on the JVM.
_MULTIPLIER = 25214903917
_INCREMENT = 11
_MODULUS = 1 << 48


def _jump_ahead_coefficients(n_steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the factors and addends that advance the LCG by ``n_steps``, using binary exponentiation."""
    n_steps = n_steps.astype(np.uint64)
    multiplier = _MULTIPLIER
    increment = _INCREMENT
    factors = np.ones_like(n_steps)
    addends = np.zeros_like(n_steps)
    while n_steps.any():
        bits, n_steps = n_steps & 1, n_steps >> 1
        scale = 1 + bits * (multiplier - 1)
        factors = scale * factors
        addends = scale * addends + bits * increment
        multiplier, increment = (
            multiplier**2 % _MODULUS,
            (multiplier + 1) * increment % _MODULUS,
        )
    return factors, addends


def random_entries_at(
    positions: np.ndarray, seed: int, offsets: np.ndarray | int = 0
) -> np.ndarray:
    """Return the values at ``positions + offsets`` in the seeded random sequence, uniform in [-1, 1).

    Jump-ahead coefficients are computed separately for the two arrays, before they are broadcast together.
    """
    high = (seed ^ _MULTIPLIER) % _MODULUS
    for factors, addends in map(
        _jump_ahead_coefficients,
        (2 * positions + 1, 2 * np.atleast_1d(offsets).astype(np.int64)),
    ):
        high = (factors * high + addends) % _MODULUS
    low = (_MULTIPLIER * high + _INCREMENT) % _MODULUS
    return ((high >> 22 << 27) + (low >> 21)) / (1 << 52) - 1


def generate_hyperplanes(n_planes: int, n_dims: int, seed: int = 0) -> np.ndarray:
    """Generate a matrix with one hyperplane per row, filled in row-major order with values uniform in [-1, 1)."""
    return random_entries_at(
        np.arange(n_planes * n_dims).reshape(n_planes, n_dims), seed
    )


@dataclass(frozen=True)
class Hyperplanes:
    """Hyperplanes stored in ``matrix``, or generated on demand from ``seed`` when ``matrix`` is None."""

    n_planes: int
    width: int
    seed: int = 0
    matrix: np.ndarray | None = None

    def columns(self, plane_ids: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if self.matrix is None:
            return random_entries_at(
                plane_ids[:, None] * self.width, self.seed, indices
            )
        return self.matrix[plane_ids[:, None], indices]

    def products(self, rows: Rows, plane_ids: np.ndarray | None = None) -> np.ndarray:
        return rows.project(
            partial(
                self.columns,
                np.arange(self.n_planes) if plane_ids is None else plane_ids,
            )
        )

    def margins(self, rows: Rows, plane_ids: np.ndarray) -> np.ndarray:
        """Return the signed distance from each normalized row to each of the given planes.

        Distances are scaled by the standard deviation of the distance for a random unit vector.
        """
        variances = (
            1 / 3 if self.matrix is None else (self.matrix[plane_ids] ** 2).mean(axis=1)
        )
        return (
            self.products(rows, plane_ids)
            / safe_row_norms(rows)[:, None]
            / np.sqrt(variances + (variances == 0))
        )


def bucket_codes(signs: np.ndarray) -> np.ndarray:
    """Encode the signs along the last axis as a base-3 integer, with the first plane as the least significant digit."""
    return (signs.astype(np.int64) + 1) @ 3 ** np.arange(
        signs.shape[-1], dtype=np.int64
    )


class Sides(NamedTuple):
    """Projection signs and the probe cost of flipping each one, per vector and plane of a single hash table."""

    signs: np.ndarray
    costs: np.ndarray

    @staticmethod
    def of(margins: np.ndarray, probe_margin: float) -> "Sides":
        """Compute signs and flip costs from margins.

        A zero margin has no sign to flip, so a zero vector probes only its own bucket.
        """
        ratios = np.abs(margins) / probe_margin if probe_margin else np.inf
        costs = np.where(
            margins == 0,
            _BARRED,
            np.clip(np.ceil(ratios * BUDGET), _LEAST_COST, _BARRED),
        )
        return Sides(np.sign(margins).astype(np.int8), costs.astype(np.int16))

    def probes(
        self, vector_ids: np.ndarray, budgets: np.ndarray, planes: slice
    ) -> tuple[np.ndarray, ...]:
        """Return the vector index, bucket code and remaining budget of each probe over ``planes`` within budget."""
        signs = self.signs[:, planes]
        costs = self.costs[:, planes]
        codes = bucket_codes(signs[vector_ids])
        for plane in range(signs.shape[1]):
            in_budget = np.flatnonzero(costs[vector_ids, plane] <= budgets)
            flip_ids = vector_ids[in_budget]
            codes = np.concatenate(
                [
                    codes,
                    codes[in_budget]
                    - 2 * 3**plane * signs[flip_ids, plane].astype(np.int64),
                ]
            )
            budgets = np.concatenate(
                [budgets, budgets[in_budget] - costs[flip_ids, plane]]
            )
            vector_ids = np.concatenate([vector_ids, flip_ids])
        return vector_ids, codes, budgets

    def reach(self, query_ids: np.ndarray, candidate_ids: np.ndarray) -> np.ndarray:
        """Return whether each query probes the bucket of its corresponding candidate."""
        candidate_signs = self.signs[candidate_ids]
        costs = np.where(candidate_signs == 0, _BARRED, self.costs[query_ids])
        return (costs * (self.signs[query_ids] != candidate_signs)).sum(
            axis=1
        ) <= BUDGET


@dataclass(frozen=True)
class HashTables:
    """LSH tables of ``bits`` planes each, for rows of type ``kind``. The first ``cell_bits`` planes define the cell."""

    planes: Hyperplanes
    bits: int
    cell_bits: int
    probe_margin: float = 0.0
    kind: type[Rows] = DenseRows

    def __len__(self) -> int:
        return self.planes.n_planes // self.bits

    def sides(self, rows: Rows, table_id: int) -> Sides:
        if self.bits > MAX_BITS_PER_TABLE:
            raise ValueError(
                f"a hash table can have at most {MAX_BITS_PER_TABLE} planes"
            )
        return Sides.of(
            self.planes.margins(rows, table_id * self.bits + np.arange(self.bits)),
            self.probe_margin,
        )


def plan_probes(
    bits: int, cell_bits: int, distance: float, recall: float, query_fraction: float
) -> tuple[int, float]:
    """Return the cheapest table count and probe margin that achieve ``recall`` for pairs at ``distance``.

    Margins are approximately normal, so both values are estimated by simulation without reading any data. A
    ``query_fraction`` of 1 means a self-join, where either vector of a pair can find the other and a single copy of a
    vector in its own cell serves as both query and candidate.
    """
    base, noise = np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, bits))
    margins = np.vstack(
        [base, (1 - distance) * base + math.sqrt(distance * (2 - distance)) * noise]
    )
    left_ids, right_ids = np.split(np.arange(len(margins)), 2)
    sample = (left_ids[:_TRIAL_VECTORS], np.full(_TRIAL_VECTORS, BUDGET))
    plans = []
    for probe_margin in _CANDIDATE_MARGINS.tolist():
        sides = Sides.of(margins, probe_margin)
        is_found = sides.reach(left_ids, right_ids) | (
            query_fraction == 1 and sides.reach(right_ids, left_ids)
        )
        table_recall = max(is_found.mean(), 1 / _TRIAL_PAIRS)
        n_tables = (
            1
            if table_recall >= recall
            else math.ceil(math.log1p(-recall) / math.log1p(-table_recall))
        )
        n_cells, n_buckets = (
            len(sides.probes(*sample, slice(n))[0]) / _TRIAL_VECTORS
            for n in (cell_bits, bits)
        )
        cost = (
            1 + query_fraction * (n_cells - 1)
        ) * _PROBES_PER_SHUFFLE + query_fraction * n_buckets
        plans.append((n_tables * cost, n_tables, round(probe_margin, 2)))
    return min(plans)[1:]
