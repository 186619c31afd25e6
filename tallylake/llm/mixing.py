"""Block-level sampling of sources to target weights, using only native Spark expressions.

1. Shuffle each source's documents by hash and pack their words into fixed-size blocks.
2. Sample a source for every slot of every output shard. The multinomial sample is conditioned on
   the source totals (sampling without replacement), so each source meets its target within its cap.
3. Map each source's n-th slot to a block with a pseudorandom permutation per source and epoch.
4. Join slots to blocks on source and block index, which avoids key skew even for large sources.

All sampling is hash-based, so the mix is deterministic and independent of partitioning. Only tables
with one row per source are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.corpus import (
    attach,
    id_in,
    keyed_rows,
    dedup_keyed_rows,
    row_key,
    replace_doc_text,
    workspace,
)
from tallylake.llm.texts import WHITESPACE_PATTERN, WORD_PATTERN
from tallylake.operators.joins import KeySource, join_lookup
from tallylake.session import shuffle_partitions
from tallylake.sources.files import materialize

SWAP_ROUNDS = 24
RANGES_PER_PARTITION = 4
DRAWS_PER_ROW = 2**14


@dataclass(frozen=True)
class MixRules:
    """Settings to sample `share` times the corpus's words, each at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 1


DEFAULT_RULES = MixRules()


@dataclass(frozen=True)
class CorpusMix:
    """A sampled mix of `docs`.

    `pieces` holds the layout: each row assigns `words` words of document `key`, starting at
    `first_word`, to a `shard`, `slot` and `position` for one `epoch`. `placed` has one row per
    document.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, source `target` and words `taken`."""
        words_taken = self.pieces.groupBy("key", "offset").agg(
            F.sum("words").alias("taken")
        )
        return self.placed.join(words_taken, ["key", "offset"], "left").select(
            id_in("key").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return each row of `docs` once per epoch that samples it, with only the sampled words."""
        epoch_parts = self.pieces.groupBy("key", "offset", "size", "epoch").agg(
            F.expr(
                "if(sum(words) = size, array(),"
                " sort_array(collect_list(struct(first_word, words))))"
            ).alias("parts")
        )
        sampled_docs = self._with_docs(epoch_parts.select("key", "parts"))
        excerpt = F.array_join(_extract_excerpts(), "")
        text = F.when(F.size("parts") > 0, excerpt).otherwise(F.col("doc.text"))
        return replace_doc_text(sampled_docs, text)

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with its `doc_ids` and `texts` in order."""
        part = F.struct("shard", "slot", "position", "first_word", "words")
        parts = self.pieces.groupBy("key").agg(F.collect_list(part).alias("parts"))
        return (
            self._with_docs(parts)
            .withColumn("text", _extract_excerpts())
            .selectExpr("doc.doc_id", "inline(arrays_zip(parts, text))")
            .groupBy("parts.shard", "parts.slot")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(parts.position, doc_id, text))) filling"
                )
            )
            .selectExpr(
                "shard", "slot", "filling.doc_id AS doc_ids", "filling.text AS texts"
            )
        )

    def _with_docs(self, parts: DataFrame) -> DataFrame:
        return attach(dedup_keyed_rows(keyed_rows(self.docs, "source")), parts, "inner")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Return a column that looks up each source's weight by name, falling back to `default`."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(map(float, weights)))[source_index % len(weights)]


def mix_sources(
    docs: DataFrame, weight: Column, rules: MixRules = DEFAULT_RULES
) -> CorpusMix:
    """Sample a mix of `docs`; `weight` is evaluated on a table of `source` and `source_size`.

    Each source contributes its target, rounded to a whole word. Null is treated as a regular
    source, and sources without a positive weight contribute nothing. Null or blank text has no
    words and is never sampled. Every row counts as a document, including duplicate rows and ids.
    Other columns are preserved.
    """
    num_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sizes = docs.select(
        row_key("source").alias("key"),
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        num_words.alias("size"),
    )
    with workspace(docs.sparkSession) as scratch:
        sizes = scratch.materialize(sizes)
        sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = scratch.materialize(
            _compute_word_targets(sources.select("*", "origin.source"), weight, rules)
        )
        doc_offsets = materialize(_assign_offsets(sizes, targets, rules))
        slots = _assign_slots(_shard_counts(targets, rules), rules)
        return CorpusMix(
            docs, doc_offsets, materialize(_build_layout(doc_offsets, slots, rules))
        )


def permutation_sql(index: str, size: str, *seeds: object) -> str:
    """Build SQL for a pseudorandom permutation of 0 to `size` - 1 (Hoang et al., "swap-or-not").

    Each round pairs up the values and hashes each pair to decide whether to swap it.
    """
    round_key = ", ".join(map(str, [*seeds, "step"]))
    partner = f"pmod(pmod(xxhash64({round_key}), {size}) - at, {size})"
    return f"""aggregate(sequence(1, {SWAP_ROUNDS}), bigint({index}), (at, step) ->
        if(xxhash64({round_key}, greatest(at, {partner})) < 0, {partner}, at))"""


def _compute_word_targets(
    sources: DataFrame, weight: Column, rules: MixRules
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a cap (water-filling).

    Sources are sorted by how soon they reach their cap. Capping each prefix of that order gives a
    rate of words per unit weight for the remaining sources. The final rate is the maximum of these.
    """
    window_prefix = "ORDER BY try_divide(cap, weight), origin ROWS BETWEEN"
    return (
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "cap", F.expr(f"if(weight > 0, {rules.max_epochs} * source_size, 0)")
        )
        .selectExpr(
            "*",
            f"""try_divide(
                double({rules.share}) * sum(source_size) OVER ()
                    + cap - sum(cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW),
                sum(weight) OVER () + weight
                    - sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW)) AS rate""",
        )
        .selectExpr(
            "origin", "source_size", "least(cap, weight * max(rate) OVER ()) AS target"
        )
    )


def _assign_offsets(sizes: DataFrame, targets: DataFrame, rules: MixRules) -> DataFrame:
    """Add each document's `offset` in its source, using a running sum bucketed by hash range."""
    num_buckets = RANGES_PER_PARTITION * shuffle_partitions(sizes.sparkSession)
    bucketed = sizes.selectExpr(
        "*",
        f"xxhash64(key, {rules.seed}) AS draw",
        f"draw DIV {2**64 // num_buckets}L AS lane",
    )
    offsets = (
        bucketed.groupBy("origin", "lane")
        .agg(F.sum("size").alias("words"))
        .selectExpr(
            "*", "sum(words) OVER (PARTITION BY origin ORDER BY lane) - words AS before"
        )
    )
    offsets = join_lookup(
        offsets, targets, "origin", KeySource(targets.select("origin"))
    )
    bucket_window = (
        "PARTITION BY origin, lane ORDER BY draw, key ROWS UNBOUNDED PRECEDING"
    )
    return bucketed.join(offsets, ["origin", "lane"]).selectExpr(
        *sizes.columns,
        "source_size",
        "target",
        f"before + sum(size) OVER ({bucket_window}) - size AS offset",
    )


def _shard_counts(targets: DataFrame, rules: MixRules) -> DataFrame:
    """Count the slots allocated to each source in each shard.

    Every block that a source contributes gets a global index (`ticket`), and a permutation of
    those indices assigns the blocks to slots.
    """
    block_size = rules.block_words
    quotas = targets.filter("round(target) > 0").selectExpr(
        "origin",
        "source_size",
        "bigint(round(target)) AS goal",
        f"goal DIV source_size * ((source_size + {block_size - 1}) DIV {block_size})"
        f" + (goal % source_size + {block_size - 1}) DIV {block_size} AS tickets",
    )
    index_ranges = quotas.selectExpr(
        "*",
        "sum(tickets) OVER (ORDER BY origin) AS beyond",
        "sum(tickets) OVER () AS slots",
    ).selectExpr(
        "*",
        f"explode(sequence(beyond - tickets, beyond - 1, {DRAWS_PER_ROW})) AS first",
    )
    shard_sql = (
        f"{permutation_sql('ticket', 'slots', rules.seed)} DIV {rules.shard_blocks}"
    )
    return (
        index_ranges.repartition(shuffle_partitions(targets.sparkSession), "first")
        .withColumn("last", F.expr(f"least(first + {DRAWS_PER_ROW}, beyond) - 1"))
        .withColumn("ticket", F.expr("explode(sequence(first, last))"))
        .withColumn("shard", F.expr(shard_sql))
        .groupBy("origin", "source_size", "goal", "shard")
        .count()
    )


def _assign_slots(shard_counts: DataFrame, rules: MixRules) -> DataFrame:
    """Assign each slot a source, epoch, block and end offset within the source.

    A source's partial block comes last in each epoch, and its final slot is truncated to the
    target word count.
    """
    block_size, seed = rules.block_words, rules.seed
    return (
        shard_counts.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY origin ORDER BY shard) - count AS first_draw",
            "sum(count) OVER (PARTITION BY shard ORDER BY origin) - count AS first_slot",
            "sum(count) OVER (PARTITION BY shard) AS slots",
            f"source_size DIV {block_size} AS full_blocks",
            f"(source_size + {block_size - 1}) DIV {block_size} AS blocks",
        )
        .repartition(shuffle_partitions(shard_counts.sparkSession), "origin", "shard")
        .selectExpr("*", "explode(sequence(0, count - 1)) AS nth")
        .selectExpr(
            "*",
            "(first_draw + nth) DIV blocks epoch",
            "(first_draw + nth) % blocks place",
        )
        .selectExpr(
            "origin",
            "shard",
            f"{permutation_sql('first_slot + nth', 'slots', seed, 'shard')} AS slot",
            "epoch",
            f"if(place < full_blocks, {permutation_sql('place', 'full_blocks', seed, 'origin', 'epoch')},"
            " place) AS block",
            f"block * {block_size} + least({block_size}, goal - epoch * source_size - place * {block_size})"
            " AS end",
        )
    )


def _build_layout(
    doc_offsets: DataFrame, slots: DataFrame, rules: MixRules
) -> DataFrame:
    block_size = rules.block_words
    doc_blocks = doc_offsets.filter("size > 0").selectExpr(
        "*",
        f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})) AS block",
    )
    return (
        doc_blocks.join(slots.hint("merge"), ["origin", "block"])
        .withColumn("start", F.expr(f"greatest(offset, block * {block_size})"))
        .selectExpr(
            "shard",
            "slot",
            f"start % {block_size} AS position",
            "key",
            "offset",
            "size",
            "epoch",
            "start - offset AS first_word",
            "least(offset + size, end) - start AS words",
        )
        .filter("words > 0")
    )


def _extract_excerpts() -> Column:
    """Extract the text of `doc` for each entry in `parts`, including trailing whitespace.

    The outer transform only binds the word array to a variable, so the text is split just once.
    """

    def slice_parts(words: Column) -> Column:
        return F.transform(
            "parts",
            lambda part: F.array_join(
                F.slice(words, part.first_word + 1, part.words), ""
            ),
        )

    words = F.regexp_extract_all(
        "doc.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return F.transform(F.array(words), slice_parts)[0]
