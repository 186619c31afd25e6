"""Sequence bin packing with an island-model grouping genetic algorithm (Falkenauer).

Pieces are hash-partitioned into groups of bounded size, so each group follows the corpus's length
distribution. Each group is evolved on several islands, each processed as a separate Spark group.
Between epochs, a shuffle migrates a copy of each island's best packing to the next island.

A packing maps each piece to a bin. Crossover injects whole well-filled bins from one parent into
the other, removes the bins that now hold duplicates, and reinserts displaced pieces by best fit.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.corpus import workspace
from tallylake.llm.tasks import Columns, map_groups
from tallylake.sources.files import materialize

UNPLACED = -1
INDIVIDUAL_SCHEMA = (
    "group bigint, island int, lengths array<int>, bins array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for each group of about `group_pieces` pieces; `children` is per epoch."""

    group_pieces: int = 8192
    islands: int = 4
    epochs: int = 3
    population: int = 4
    children: int = 24
    injected_bins: int = 12
    dissolved_bins: int = 12
    seed: int = 1


DEFAULT_EVOLUTION_CONFIG = EvolutionConfig()


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling each sequence contiguously from 0.

    A piece occupies `length` tokens; null counts as 0, and exceeding `capacity` raises ValueError.
    Every row is placed exactly once, including duplicates. Existing `sequence_id` and `offset`
    columns are replaced, and all others are preserved. No group uses more sequences than best-fit
    decreasing would.
    """
    with workspace(pieces.sparkSession) as scratch:
        items = scratch.materialize(
            pieces.drop("sequence_id", "offset").select(
                F.monotonically_increasing_id().alias("item"),
                F.greatest(F.col("length").cast("int"), F.lit(0)).alias("length"),
                F.struct("*").alias("piece"),
            )
        )
        is_short = F.col("length") < capacity
        num_short, max_length = items.select(
            F.count_if(is_short), F.max("length")
        ).first()
        if (max_length or 0) > capacity:
            raise ValueError(
                f"a piece of {max_length} tokens cannot fit a sequence of {capacity}"
            )
        group_id = F.pmod(
            F.xxhash64("item"),
            F.lit(max(1, math.ceil(num_short / evolution.group_pieces))),
        )
        groups = scratch.materialize(
            items.filter(is_short)
            .groupBy(group_id.alias("group"))
            .agg(
                F.sort_array(F.collect_list(F.struct("length", "item")), False).alias(
                    "members"
                )
            )
            .selectExpr("group", "members.item AS items", "members.length AS lengths")
        )
        assignments = _places(groups, _find_best_packings(groups, capacity, evolution))
        return materialize(
            items.join(assignments.hint("merge"), "item", "left").select(
                "piece.*",
                F.coalesce("sequence_id", "item").alias("sequence_id"),
                F.coalesce("offset", F.lit(0)).alias("offset"),
            )
        )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token `ids` and list its pieces' `doc_ids` and `offsets`."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class Island:
    """The genetic search run by a single task. `lengths` must be sorted in descending order."""

    def __init__(
        self,
        lengths: np.ndarray,
        capacity: int,
        evolution: EvolutionConfig,
        rng: np.random.Generator,
    ):
        self._lengths, self._capacity = lengths, capacity
        self._evolution, self._random = evolution, rng
        self._fewest = max(
            math.ceil(lengths.sum() / capacity), (2 * lengths > capacity).sum(), 1
        )

    def founders(self) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus slightly perturbed orderings."""
        noise_levels = np.linspace(0, 0.1, self._evolution.population)
        return [
            self._best_fit(np.full(len(self._lengths), UNPLACED), noise)
            for noise in noise_levels
        ]

    def cost(self, bins: np.ndarray) -> float:
        """Return the bin count minus a tie-breaker favouring full bins over evenly filled ones."""
        fill_ratios = self._loads(bins) / self._capacity
        return len(fill_ratios) - 0.5 * float(np.mean(fill_ratios**2))

    def evolve(self, packings: list[np.ndarray]) -> list[np.ndarray]:
        """Run one epoch and return the population, lowest cost first.

        Stops early if the bin count reaches its lower bound.
        """
        by_cost = {self.cost(bins): bins for bins in packings}
        for _ in range(self._evolution.children):
            costs = sorted(by_cost)[: self._evolution.population]
            if costs[0] <= self._fewest:
                break
            ranks = self._random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[ranks[:2].min()]], by_cost[costs[ranks[2]]]
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[: self._evolution.population]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child of `receiver` by injecting bins sampled from the fuller half of `donor`.

        Bins that are fuller than their pieces' current bins are preferred. As a mutation, a few
        underfilled bins are also emptied, which makes room for the displaced pieces.
        """
        receiver_loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        gains = np.bincount(
            donor, np.maximum(donor_loads[donor] - receiver_loads[receiver], 0)
        )
        weights = (gains + 0.01) * (donor_loads >= np.median(donor_loads))
        is_injected = self._draw(weights, self._evolution.injected_bins)[donor]
        is_removed = self._draw(
            (self._capacity - receiver_loads) ** 2, self._evolution.dissolved_bins
        )
        is_removed[receiver[is_injected]] = True
        child = np.where(is_removed[receiver], UNPLACED, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self._best_fit(child, self._random.uniform(0, 0.1))

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Return a mask of 1 to `max_samples` entries, sampled by weight without replacement."""
        num_samples = min(self._random.integers(1, max_samples + 1), len(weights))
        keys = weights / self._random.exponential(size=len(weights))
        return (keys >= np.partition(keys, -num_samples)[-num_samples]) & (weights > 0)

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self._lengths)

    def _best_fit(self, bins: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced piece, roughly longest first, to the fullest bin that fits it."""
        is_placed = bins != UNPLACED
        compact_ids = np.cumsum(np.bincount(bins[is_placed]) > 0) - 1
        bins[is_placed] = compact_ids[bins[is_placed]]
        free_space = self._capacity - np.bincount(
            bins[is_placed], self._lengths[is_placed]
        ).astype(int)
        unplaced = np.flatnonzero(~is_placed)
        noisy_lengths = self._lengths[unplaced] * (
            1 + noise * self._random.standard_normal(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-noisy_lengths, kind="stable")]
        min_length = int(self._lengths[unplaced].min(initial=self._capacity))
        open_bin_ids = np.flatnonzero(free_space >= min_length)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        num_bins, assignments = len(free_space), []
        for length in self._lengths[unplaced].tolist():
            best_idx = bisect_left(open_bins, (length,))
            if best_idx < len(open_bins):
                remaining, bin_id = open_bins.pop(best_idx)
            else:
                remaining = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if remaining - length >= min_length:
                insort(open_bins, (remaining - length, bin_id))
        bins[unplaced] = assignments
        return bins


def _find_best_packings(
    groups: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    population = groups.selectExpr(
        "group",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "lengths",
        "CAST(NULL AS array<int>) AS bins",
    )
    for epoch in range(evolution.epochs):
        evolve = partial(_run_epoch, capacity, evolution, epoch)
        population = map_groups(
            population, ["group", "island"], evolve, INDIVIDUAL_SCHEMA
        )
    return population.groupBy("group").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, rows: pa.Table
) -> Columns:
    """Return the island's next population, plus a copy of its best packing for the next island."""
    group_id = rows["group"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"].drop_null()[0].values.to_numpy()
    rng = np.random.default_rng([evolution.seed, group_id, island_id, epoch])
    island = Island(lengths, capacity, evolution, rng)
    population = [bins.values.to_numpy() for bins in rows["bins"].drop_null()]
    packings = island.evolve(
        sorted(population, key=np.ndarray.tobytes) or island.founders()
    )
    target_islands = [island_id] * len(packings) + [(island_id + 1) % evolution.islands]
    packings.append(packings[0])
    return {
        "group": [group_id] * len(packings),
        "island": target_islands,
        "lengths": [lengths] + [None] * (len(packings) - 1),
        "bins": [bins.astype(np.int32) for bins in packings],
        "cost": list(map(island.cost, packings)),
    }


def _places(groups: DataFrame, packings: DataFrame) -> DataFrame:
    """Return each item's `sequence_id` (the id of the first item in its bin) and `offset`."""
    bin_window = Window.partitionBy("group", "bin").orderBy("item")
    return (
        groups.join(packings.hint("merge"), "group")
        .selectExpr(
            "group", "inline(arrays_zip(items, lengths, bins)) AS (item, length, bin)"
        )
        .select(
            "item",
            F.first("item").over(bin_window).alias("sequence_id"),
            (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
        )
    )
