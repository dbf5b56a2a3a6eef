"""Scoring and merging lists of neighbours, inside a task.

A *point* is a vector as bytes, without loss: the width of a component, then the components. Scores
are in double precision, because those of near copies differ by less than a float can tell.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reqsift.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    offsets,
    find_runs,
    spans,
    rebatch_by_group,
)

CANDIDATES_SCHEMA = "node long, neighbours array<long>, scores array<double>"
NEIGHBOUR_LISTS_SCHEMA = f"{CANDIDATES_SCHEMA}, point binary, floor double, fresh array<long>, best_fresh_place int"
MATCHES_SCHEMA = "query long, vec_id long, score double"

_PRODUCTS_PER_SUM = 1 << 16


def encode_points(vectors: pa.Array, dimensions: int) -> pa.Array:
    """The points of vectors. Floats stay floats, and all other numbers become doubles."""
    values = vectors.flatten().to_numpy()
    width = 4 if values.dtype == np.float32 else 8
    rows = values.astype(f"<f{width}").view(np.uint8).reshape(-1, dimensions * width)
    return to_binary_array(np.insert(rows, 0, width, axis=1), np.arange(len(rows) + 1))


def decode_points(points: pa.Array) -> np.ndarray:
    """At least one point, all from the same table, as rows of a matrix of doubles."""
    packed = flatten_bytes(points)[0].reshape(len(points), -1)
    return packed[:, 1:].copy().view(f"<f{packed[0, 0]}").astype(np.float64, copy=False)


def _list_offsets(column: pa.Array) -> np.ndarray:
    return offsets(pc.list_value_length(column).to_numpy())


def _exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows, added from left to right so that equal scores are equal everywhere.

    A matrix product adds in an order of its own.
    """
    return 0.0 + np.cumsum(left * right, axis=1)[:, -1]


def _build_candidate_batch(
    receivers: np.ndarray, to: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """The offers of ``nodes``, each ``to`` one of the receivers, which come in order."""
    starts, sizes = find_runs(to)
    columns = [
        receivers[to[starts]],
        to_list_array(nodes, sizes),
        to_list_array(scores, sizes),
    ]
    return pa.record_batch(columns, ["node", "neighbours", "scores"])


def introduce(
    batches: Iterable[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    """Offer each node of a ``pivot`` those of the pivot's other nodes that could enter its list.

    Two nodes of which neither ``is_new`` there have met before, and are not offered again.
    """
    for batch in rebatch_by_group(batches, "pivot"):
        nodes = batch["node"].to_numpy()
        floors = batch["floor"].to_numpy()
        is_old = ~batch["is_new"].to_numpy(zero_copy_only=False)
        points, found = decode_points(batch["point"]), []
        for group in spans(batch["pivot"]):
            scores = points[group] @ points[group].T
            floor = floors[group, None]
            scores[np.outer(is_old[group], is_old[group])] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            if np.count_nonzero(scores > floor) > degree * len(scores):
                last = np.partition(scores, -degree, axis=1)[:, [-degree]]
                floor = np.maximum(floor, np.nextafter(last, -np.inf))
            rows, columns = np.nonzero(scores > floor)
            found.append(
                (group.start + rows, nodes[group][columns], scores[rows, columns])
            )
        yield _build_candidate_batch(
            nodes, *map(np.concatenate, zip(*found, strict=True))
        )


def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offer a node's ``visitors`` the ``links`` that could enter their beams, scored exactly."""
    for batch in filter(len, batches):
        links, visitors = batch["links"].flatten(), batch["visitors"].flatten()
        points, queries = (
            decode_points(side.field("point")) for side in (links, visitors)
        )
        extents = (
            pairwise(_list_offsets(batch[name]).tolist())
            for name in ("links", "visitors")
        )
        floors = visitors.field("floor").to_numpy()
        pairs = []
        for (start, end), (first, last) in zip(*extents, strict=True):
            is_better = (
                queries[first:last] @ points[start:end].T > floors[first:last, None]
            )
            pairs.append(np.argwhere(is_better) + [first, start])
        pairs = np.concatenate(pairs)
        parts = np.array_split(
            pairs, 1 + len(pairs) * points.shape[1] // _PRODUCTS_PER_SUM
        )
        scores = [
            _exact_scores(queries[part[:, 0]], points[part[:, 1]]) for part in parts
        ]
        askers, nodes = (side.field("node").to_numpy() for side in (visitors, links))
        yield _build_candidate_batch(
            askers, pairs[:, 0], nodes[pairs[:, 1]], np.concatenate(scores)
        )


def _top_k_ids(
    ids: np.ndarray, scores: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` best distinct ids, each with its best score. Ties go to the smaller id."""
    order = np.lexsort((ids, -scores))
    best = order[np.sort(np.unique(ids[order], return_index=True)[1])[:size]]
    return ids[best], scores[best]


def scan(
    batches: Iterable[pa.RecordBatch], queries: pa.RecordBatch, size: int
) -> Iterator[pa.RecordBatch]:
    """Match each of some queries with its ``size`` best ids, by comparing it with every row.

    All rows that could rank within the rounding error of a matrix product are scored exactly.
    """
    wanted = decode_points(queries["point"])
    best = [(np.empty(0, np.int64), np.empty(0))] * len(wanted)
    for batch in filter(len, batches):
        batch = batch.sort_by("vec_id")
        ids, points = batch["vec_id"].to_numpy(), decode_points(batch["point"])
        starts = find_runs(ids)[0]
        last = min(size, len(starts))
        rounding = (
            2 * points.shape[1] * np.finfo(float).eps * np.linalg.norm(points, axis=1)
        )
        for at, query in enumerate(wanted):
            rough = points @ query
            error = rounding * np.linalg.norm(query)
            floor = np.partition(np.maximum.reduceat(rough - error, starts), -last)[
                -last
            ]
            close = rough + error >= floor
            scores = _exact_scores(points[close], query)
            best[at] = _top_k_ids(*map(np.append, best[at], (ids[close], scores)), size)
    askers = np.repeat(queries["node"].to_numpy(), [len(ids) for ids, _ in best])
    ids, scores = map(np.concatenate, zip(*best, strict=True))
    yield pa.record_batch({"query": askers, "vec_id": ids, "score": scores})


def merge(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Keep the ``size`` best of each node's list and offers. Its first row holds the list.

    ``floor`` is the score to beat once a list is full. ``fresh`` are the newcomers, the best of
    which stands at ``best_fresh_place``; that is ``size`` if there are none.
    """
    for batch in rebatch_by_group(batches, "node"):
        own, counts = find_runs(batch["node"].to_numpy())
        bounds = _list_offsets(batch["neighbours"])
        nodes, scores = (
            batch[name].flatten().to_numpy() for name in ("neighbours", "scores")
        )
        kept, fresh, places = [], [], []
        for start, offered, end in zip(
            *bounds[[own, own + 1, own + counts]].tolist(), strict=True
        ):
            distinct = start + np.unique(nodes[start:end], return_index=True)[1]
            best = distinct[np.argsort(-scores[distinct], kind="stable")[:size]]
            new = np.flatnonzero(best >= offered)
            kept.append(best)
            fresh.append(best[new])
            places.append(new[0] if len(new) else size)
        floors = [scores[best[-1]] if len(best) == size else -np.inf for best in kept]
        chosen = np.concatenate(kept)
        sizes = list(map(len, kept))
        yield pa.record_batch(
            {
                "node": batch["node"].take(own),
                "neighbours": to_list_array(nodes[chosen], sizes),
                "scores": to_list_array(scores[chosen], sizes),
                "point": batch["point"].take(own),
                "floor": np.array(floors, np.float64),
                "fresh": to_list_array(
                    nodes[np.concatenate(fresh)], list(map(len, fresh))
                ),
                "best_fresh_place": np.array(places, np.int32),
            }
        )
