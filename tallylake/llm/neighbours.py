"""Maximum inner product search with query-aware LSH collision counting (Huang et al., "QALSH").

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a shorter
distance. The index holds one sorted array per random projection. A search centres a window on the
query in each array and computes exact scores for the vectors that fall in enough windows. The
windows are widened ("virtual rehashing") until the top neighbours lie within the current radius.

All vectors are indexed in shards of bounded size, and each block of queries searches every shard.
There is no candidate limit: a query in a dense region scores every vector with enough collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.corpus import workspace
from tallylake.llm.tasks import Columns, map_groups
from tallylake.sources.files import materialize

IS_VALID_VECTOR = """
    id IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(vector, x -> x != 0)
"""
# Number of vectors sampled from a shard to estimate its initial search radius.
NUM_PROBES = 16
MIN_RADIUS = 2.0**-10


@dataclass(frozen=True)
class IndexSettings:
    """Parameters of the LSH index.

    A window's half-width is `window` times the radius. The collision threshold is the highest count
    that a vector at the radius reaches with probability `recall`; closer vectors are more likely to
    reach it. Each task holds about `shard_rows` vectors and `block_rows` queries.
    """

    projections: int = 96
    window: float = 1.5
    growth: float = 2.0
    recall: float = 0.95
    shard_rows: int = 8192
    block_rows: int = 4096
    seed: int = 1

    @property
    def collisions_needed(self) -> int:
        """The collision threshold, derived from the binomial distribution of collision counts."""
        p = math.erf(self.window / math.sqrt(2))
        n = self.projections
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= 1 - self.recall for cdf in accumulate(pmf))


DEFAULT_SETTINGS = IndexSettings()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the approximate top `count` matches per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product in double precision, with ties broken by the smaller id. A query never matches its own
    id and is only compared with vectors of the same dimension. Rows with a null id are dropped, as
    are vectors that are null, empty, zero or contain a null or non-finite value. Identical rows are
    deduplicated; distinct queries that share an id are ranked separately.
    """
    with workspace(vectors.sparkSession) as scratch:
        index_df, query_df = (
            scratch.materialize(_select_valid_vectors(df)) for df in (vectors, queries)
        )
        num_shards = max(1, math.ceil(index_df.count() / settings.shard_rows))
        num_blocks = max(1, math.ceil(query_df.count() / settings.block_rows))
        index_df = index_df.selectExpr(
            "*",
            f"int(pmod(row, {num_shards})) shard",
            f"explode(sequence(0, {num_blocks - 1})) block",
        )
        query_df = query_df.selectExpr(
            "*",
            f"explode(sequence(0, {num_shards - 1})) shard",
            f"int(pmod(row, {num_blocks})) block",
        )
        matches = map_groups(
            index_df.withColumn("is_query", F.lit(False)).unionByName(
                query_df.withColumn("is_query", F.lit(True))
            ),
            ["dimensions", "shard", "block"],
            partial(_search_shard, count, settings),
            "query_id bigint, row bigint, vec_id bigint, score double",
        )
        rank_window = Window.partitionBy("query_id", "row").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return materialize(
            ranked.filter(F.col("rank") <= count).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


class CollisionIndex:
    """An in-memory index of one shard's sorted random projections."""

    def __init__(self, vectors: np.ndarray, settings: IndexSettings):
        self._vectors, self._settings = vectors, settings
        self._needed = settings.collisions_needed
        scaled = vectors / np.abs(vectors).max()
        self._inside = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt(np.maximum(1 - np.square(self._inside).sum(axis=1), 0))
        shape = (settings.projections, vectors.shape[1] + 1)
        self._directions = np.random.default_rng(settings.seed).standard_normal(shape)
        projected = self._directions @ np.column_stack([self._inside, extra_coord]).T
        order = np.argsort(projected)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.argsort(order).astype(np.min_scalar_type(len(vectors)))

    def search(
        self, queries: np.ndarray, excluded: list[slice], count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of each query's top matches, skipping `excluded` ones."""
        unit_queries = _l2_normalise(queries)
        results = [None] * len(queries)
        centres = unit_queries @ self._directions[:, :-1].T
        radii = np.full(len(queries), self._first_radius(count))
        active = np.arange(len(queries))
        while len(active):
            starts, widths = self._windows(centres[active], radii[active])
            target_radii = np.full(len(active), np.inf)
            for i, query_idx in enumerate(active):
                is_candidate = self._collisions(starts[i], widths[i]) >= self._needed
                if is_candidate.all():
                    target_radii[i] = 0
                is_candidate[excluded[query_idx]] = False
                results[query_idx] = top_k, _ = self._verify(
                    queries[query_idx], is_candidate, count
                )
                if len(top_k) == count:
                    target_radii[i] = min(
                        target_radii[i],
                        _unit_sphere_distance(
                            self._inside[top_k[-1]] @ unit_queries[query_idx]
                        ),
                    )
            is_active = target_radii > radii[active]
            active = active[is_active]
            radii[active] = np.minimum(
                radii[active] * self._settings.growth, target_radii[is_active]
            )
        return results

    def _first_radius(self, count: int) -> float:
        probes = _l2_normalise(self._vectors[:: -(-len(self._vectors) // NUM_PROBES)])
        inner_products = np.sort(probes @ self._inside.T)[
            :, -min(count + 1, len(self._vectors))
        ]
        return max(float(np.median(_unit_sphere_distance(inner_products))), MIN_RADIUS)

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's start index and length for each query and projection."""
        half_widths = self._settings.window * radii
        starts, ends = np.empty((2, *centres.shape), self._places.dtype)
        for i, values in enumerate(self._sorted):
            starts[:, i] = np.searchsorted(values, centres[:, i] - half_widths)
            ends[:, i] = np.searchsorted(values, centres[:, i] + half_widths, "right")
        return starts, ends - starts

    def _collisions(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Count the windows that contain each vector.

        Positions are unsigned, so those before a window's start wrap around and fail the check.
        """
        in_window = self._places - starts[:, None] < widths[:, None]
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(starts))
        )

    def _verify(
        self, query: np.ndarray, is_candidate: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(is_candidate)
        # Unlike matmul, einsum rounds identically for equal vectors, so their scores tie exactly.
        scores = np.einsum("ij,j->i", self._vectors.take(indices, axis=0), query)
        if len(indices) > count:
            meets_cutoff = ~(scores < np.partition(scores, -count)[-count])
            indices = indices[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:count]
        return indices[top_k], scores[top_k]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(IS_VALID_VECTOR)
        .distinct()
        .selectExpr("*", "xxhash64(id, vector) AS row", "size(vector) AS dimensions")
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unit_sphere_distance(inner_products: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * inner_products, 0))


def _search_shard(count: int, settings: IndexSettings, group: pa.Table) -> Columns:
    query_rows, index_rows = group.filter(pc.field("is_query")), group.filter(
        ~pc.field("is_query")
    )
    if not (len(query_rows) and len(index_rows)):
        return {"query_id": [], "row": [], "vec_id": [], "score": []}
    index_rows = index_rows.sort_by([("id", "ascending"), ("row", "ascending")])
    vectors, queries = (
        pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
        for rows in (index_rows, query_rows)
    )
    ids = index_rows["id"].to_numpy()
    query_ids = query_rows["id"].to_numpy()
    excluded = list(
        map(slice, ids.searchsorted(query_ids), ids.searchsorted(query_ids, "right"))
    )
    indices, scores = zip(
        *CollisionIndex(vectors, settings).search(queries, excluded, count)
    )
    query_indices = np.repeat(np.arange(len(query_rows)), list(map(len, indices)))
    return {
        "query_id": query_ids[query_indices],
        "row": query_rows["row"].take(query_indices),
        "vec_id": ids[np.concatenate(indices)],
        "score": np.concatenate(scores),
    }
