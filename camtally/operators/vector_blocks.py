"""Executor-side operations on blocks of sparse unit vectors, used by `neighbours`.

A block is an Arrow table with a row per vector: its `owner`, and lists of `features` and `weights`.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OWNER = "owner"
NEIGHBOUR = "neighbour"
SIMILARITY = "similarity"

# Similarities are compared to this many decimal places, with ties broken by the smaller id.
DECIMALS = 9

# Covers the largest angular difference between similarities that tie after rounding.
ANGLE_TOLERANCE = 1e-4

MATCH_SCHEMA = f"{OWNER} bigint, {NEIGHBOUR} bigint, {SIMILARITY} double"
VISIT_SCHEMA = f"{OWNER} bigint, block bigint"
CONE_SCHEMA = (
    "block bigint, features array<bigint>, axis array<double>, ceilings array<double>, "
    "radius double, reach double"
)

_FEATURES_PER_PRODUCT = 1024


def top_k_matches(k: int, queries: pa.Table, targets: pa.Table) -> pa.Table:
    """Return the `k` most similar targets for each query vector, using matrix multiplication."""
    targets = targets.sort_by(OWNER)
    query_ids = queries[OWNER].to_numpy()
    target_ids = targets[OWNER].to_numpy()
    shared_features = np.intersect1d(_to_coo(queries)[1], _to_coo(targets)[1])
    cosines = np.zeros((len(query_ids), len(target_ids)))
    for left, right in zip(
        _iter_dense_chunks(queries, shared_features),
        _iter_dense_chunks(targets, shared_features),
        strict=True,
    ):
        cosines += left @ right.T

    is_candidate = (cosines > 0) & (query_ids[:, None] != target_ids)
    scores = np.where(is_candidate, cosines.round(DECIMALS), -1)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(np.take_along_axis(is_candidate, top_indices, axis=1))
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            OWNER: query_ids[rows],
            NEIGHBOUR: target_ids[columns],
            SIMILARITY: cosines[rows, columns],
        }
    )


def cone(block: pa.Table) -> pa.Table:
    """Return a block's bounding cone as one row. Each vector needs a similarity threshold, `bar`.

    `axis` is the normalised centroid. All vectors lie within the angle `radius` of it, and any
    match that can exceed a threshold lies within the angle `reach`. `ceilings` holds the maximum
    weight of each feature.
    """
    rows, features, weights = _to_coo(block)
    unique_features, columns = np.unique(features, return_inverse=True)
    axis = np.bincount(columns, weights)
    max_weights = np.zeros(len(unique_features))
    axis /= np.linalg.norm(axis)
    np.maximum.at(max_weights, columns, weights)
    axis_angles = _angle(np.bincount(rows, weights * axis[columns]))
    search_angles = axis_angles + _angle(block["bar"].to_numpy())
    summary = {"features": unique_features, "axis": axis, "ceilings": max_weights}
    angles = {"radius": axis_angles.max(), "reach": search_angles.max()}
    return pa.Table.from_pylist(
        [{"block": block["block"][0].as_py(), **summary, **angles}]
    )


def worthwhile_visits(block: pa.Table, cones: pa.Table) -> pa.Table:
    """Pair each vector with the blocks in `cones` that may contain a match for its threshold."""
    rows, features, weights = _to_coo(block)
    thresholds = block["bar"].to_numpy()
    candidate_masks = []
    for i in range(len(cones)):
        cone_features, axis, max_weights = (
            cones[name][i].values.to_numpy()
            for name in ("features", "axis", "ceilings")
        )
        columns = np.minimum(
            cone_features.searchsorted(features), len(cone_features) - 1
        )
        shared_weights = weights * (cone_features[columns] == features)
        min_angles = (
            _angle(np.bincount(rows, shared_weights * axis[columns]))
            - cones["radius"][i].as_py()
        )
        bounds = _upper_bounds(rows, shared_weights, max_weights[columns])
        candidate_masks.append(
            np.maximum(min_angles, _angle(bounds))
            <= _angle(thresholds) + ANGLE_TOLERANCE
        )
    cone_idx, query_idx = np.nonzero(candidate_masks)
    return pa.table(
        {OWNER: block[OWNER].take(query_idx), "block": cones["block"].take(cone_idx)}
    )


def _upper_bounds(
    rows: np.ndarray, weights: np.ndarray, max_weights: np.ndarray
) -> np.ndarray:
    """Return a per-row upper bound on sum(weights * x) over unit vectors x <= max_weights.

    Uses Lagrangian relaxation: the term multiplier * (1 - sum(x^2)) / 2 is zero for a unit vector,
    and adding it lets each feature be maximised independently. Every multiplier gives a valid
    bound, so a few are tried and the tightest is returned.
    """

    def dual_bound(multiplier: float) -> np.ndarray:
        x = np.minimum(max_weights, weights / multiplier)
        return multiplier / 2 + np.bincount(rows, x * (weights - multiplier / 2 * x))

    return np.min([dual_bound(0.1), dual_bound(0.35), dual_bound(0.7)], axis=0)


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.minimum(cosines, 1))


def _to_coo(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a block to coordinate (COO) format: row indices, features and weights."""
    features = block["features"].combine_chunks()
    weights = block["weights"].combine_chunks()
    arrays = features.value_parent_indices(), features.flatten(), weights.flatten()
    return tuple(array.to_numpy() for array in arrays)


def _iter_dense_chunks(
    block: pa.Table, feature_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the block as dense matrices, one per bounded chunk of the sorted `feature_ids`."""
    rows, features, weights = _to_coo(block)
    for start in range(0, len(feature_ids), _FEATURES_PER_PRODUCT):
        columns = feature_ids[start : start + _FEATURES_PER_PRODUCT]
        matrix = np.zeros((len(block), len(columns)))
        mask = np.isin(features, columns)
        matrix[rows[mask], columns.searchsorted(features[mask])] = weights[mask]
        yield matrix
