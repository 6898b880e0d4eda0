"""Executor-side routines for building and searching a single shard of a permutation index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybook.llm.arrays import list_array, run_offsets

# A shard has two kinds of rows: vectors, sorted by id, and inverted files, whose ``slots`` are
# zero-based indices into those vectors.
SHARD_SCHEMA = (
    "shard INT, vec_id BIGINT, vector ARRAY<DOUBLE>, home INT,"
    " pivot INT, slots ARRAY<INT>, ranks ARRAY<SMALLINT>"
)
# Ranks are compared as single bytes.
MAX_DEPTH = 255

_ROWS_PER_BATCH = 256
# Small enough that a batch's footrule sums stay in the CPU cache.
_QUERIES_PER_BATCH = 32
_ELEMENTS_PER_BATCH = 1 << 17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    squared_norms = np.square(pivots).sum(axis=1)
    nearest = np.empty((len(vectors), k), np.int16)
    for batch in _batch_slices(len(vectors), _ROWS_PER_BATCH):
        distances = squared_norms - 2 * vectors[batch] @ pivots.T
        top_k = np.argpartition(distances, k - 1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, 1))
        nearest[batch] = np.take_along_axis(top_k, order, 1)
    return nearest


def build_inverted_files(shard: pa.Table, pivots: np.ndarray, depth: int) -> pa.Table:
    """Return a shard's vectors, followed by the inverted files of their nearest pivots."""
    vectors = shard.select(["shard", "vec_id", "vector", "home"]).sort_by("vec_id")
    pivot_ids = find_nearest_pivots(to_matrix(vectors["vector"]), pivots, depth).ravel()
    order = np.argsort(pivot_ids, kind="stable")
    offsets = run_offsets(pivot_ids[order])
    inverted_files = {
        "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
        "pivot": pivot_ids[order][offsets[:-1]].astype(np.int32),
        "slots": list_array((order // depth).astype(np.int32), offsets),
        "ranks": list_array((order % depth).astype(np.int16), offsets),
    }
    return pa.concat_tables(
        [vectors, pa.table(inverted_files)], promote_options="default"
    )


class Shard:
    """A searchable in-memory shard, loaded from the output of `build_inverted_files`."""

    def __init__(self, rows: pa.Table, num_pivots: int, depth: int):
        files = rows.filter(pc.field("pivot").is_valid())
        vectors = rows.filter(pc.field("pivot").is_null()).sort_by("vec_id")
        self.ids = vectors["vec_id"].to_numpy()
        self.homes = vectors["home"].to_numpy()
        self._vectors = to_matrix(vectors["vector"])
        self._depth = depth
        # Expand each file to a dense row of one byte per vector, since dense rows sum much faster
        # than sparse postings. The last row is a sentinel for pivots with no file in this shard.
        self._file_of = np.full(num_pivots, len(files))
        self._file_of[files["pivot"].to_numpy()] = np.arange(len(files))
        self._nearness = np.zeros((len(files) + 1, len(vectors)), np.uint8)
        file_indices = np.repeat(
            np.arange(len(files)), pc.list_value_length(files["slots"])
        )
        slots, ranks = (
            np.asarray(pc.list_flatten(files[name])) for name in ("slots", "ranks")
        )
        self._nearness[file_indices, slots] = depth - ranks

    def footrule(self, heads: np.ndarray) -> np.ndarray:
        """Compute half of Spearman's footrule between each query's and each vector's pivot ranking.

        Unlisted pivots rank last, so rankings with no pivot in common are at the maximum distance.
        Each shared pivot reduces that by the smaller of its two weights, ``depth - rank``.
        """
        depth = self._depth
        shape = (len(heads), len(self.ids))
        distances = np.full(shape, depth * (depth + 1) // 2, np.uint16)
        partial_sums = np.zeros(shape, np.uint8)
        headroom = MAX_DEPTH
        for weight, file_indices in zip(
            range(depth, 0, -1), self._file_of[heads].T, strict=True
        ):
            if weight > headroom:
                distances -= partial_sums
                partial_sums[:], headroom = 0, MAX_DEPTH
            vector_weights = self._nearness[file_indices]
            headroom = headroom - weight
            partial_sums += np.minimum(
                vector_weights, np.full(shape[1], weight, np.uint8), out=vector_weights
            )
        return distances - partial_sums

    def shortlists(self, heads: np.ndarray, size: int) -> np.ndarray:
        """Return each query's top ``size`` slots by ascending footrule, breaking ties by slot."""
        num_vectors = len(self.ids)
        size = min(size, len(self.ids))
        dtype = np.int32 if num_vectors < 1 << 16 else np.int64
        top_keys = np.empty((len(heads), size), dtype)
        for batch in _batch_slices(len(heads), _QUERIES_PER_BATCH):
            keys = self.footrule(heads[batch]).astype(dtype) * num_vectors + np.arange(
                num_vectors, dtype=dtype
            )
            top_keys[batch] = np.sort(np.partition(keys, size - 1)[:, :size])
        return top_keys % num_vectors

    def reranked(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        shortlists: np.ndarray,
        k: int,
    ) -> pa.Table:
        """Rerank each query's shortlist by exact distance and return its nearest neighbours.

        Each result includes its position in the shortlist (``place``) and its ``home`` pivot.
        """
        distances = np.empty(shortlists.shape)
        batch_size = max(
            _ELEMENTS_PER_BATCH // (shortlists.shape[1] * query_vectors.shape[1]), 1
        )
        for batch in _batch_slices(len(query_vectors), batch_size):
            diffs = self._vectors[shortlists[batch]]
            diffs -= query_vectors[batch, None]
            distances[batch] = np.sqrt(np.einsum("qsd,qsd->qs", diffs, diffs))
        # Take one extra neighbour, since one of them may be the query itself.
        limit = min(k + 1, shortlists.shape[1])
        cutoffs = np.partition(distances, limit - 1)[:, [limit - 1]]
        query_idx, position = np.nonzero(distances <= cutoffs)
        order = np.lexsort(
            (shortlists[query_idx, position], distances[query_idx, position], query_idx)
        )
        query_idx, position = (
            idx[order][_first_n_per_group_mask(query_idx, limit)]
            for idx in (query_idx, position)
        )
        slots = shortlists[query_idx, position]
        results = {
            "query_id": query_ids[query_idx],
            "vec_id": self.ids[slots],
            "score": distances[query_idx, position],
        }
        results |= {"place": position.astype(np.int32), "home": self.homes[slots]}
        return pa.table(results).filter(pc.field("query_id") != pc.field("vec_id"))


def search_shard(
    rows: pa.Table,
    queries: pa.Table,
    num_pivots: int,
    depth: int,
    shortlist_size: int,
    k: int,
) -> Iterator[pa.Table]:
    """Search one shard, yielding the `Shard.reranked` results for each batch of queries.

    ``queries`` must have ``vec_id``, ``vector`` and ``head`` columns.
    """
    if not len(rows):
        return
    shard = Shard(rows, num_pivots, depth)
    for batch in queries.to_batches(_ROWS_PER_BATCH):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = to_matrix(batch["vector"])
        shortlists = shard.shortlists(to_matrix(batch["head"]), shortlist_size)
        yield shard.reranked(query_ids, query_vectors, shortlists, k)


def _batch_slices(total: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, total, batch_size))


def _first_n_per_group_mask(sorted_keys: np.ndarray, n: int) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys) < n
