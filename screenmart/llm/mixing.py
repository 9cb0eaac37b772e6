"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
(source's cumulative word count, including the document) / (source's target). Sorting all queues by finish time
interleaves the sources proportionally, so every prefix is a fair mix. The output is the prefix that fits the budget.

Both cumulative sums are computed over range partitions, so they scale regardless of source skew or cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df
from screenmart.llm.corpus import (
    document_key,
    document_text,
    deduplicate_by_key,
    has_hot_key,
    checkpoint_with_row_ids,
    salted_join,
)
from screenmart.operators.ordering import range_partition_and_sort, add_row_number

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A sampling plan: ``sizes`` has one row per input row, and ``schedule`` one per sample, with its ``position``."""

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Report each input row's word count (``size``), source size and ``target``, and words sampled (``taken``)."""
        sampled_words = self.schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return self.sizes.join(sampled_words, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "queue.source",
        )

    def documents(self, ordered: bool = True) -> DataFrame:
        """Return each document as many times as it was sampled. Set ``ordered=False`` to skip the final sort."""
        positions = self.schedule.select("key", "position")
        unique_docs = deduplicate_by_key(self.docs, document_key("source"))
        # Salting shuffles the texts a second time, so only use it when the join key is skewed.
        if has_hot_key(self.sizes):
            sampled = salted_join(positions, unique_docs, "key", spread_by="position")
        else:
            sampled = unique_docs.join(positions, "key")
        return (sampled.orderBy("position") if ordered else sampled).select(
            "document.*"
        )


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = add_row_number(
        docs.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "place",
        start=0,
    )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing any excess over a source's capacity.

    Each source's target is ``min(capacity, weight * water_level)``. Assuming the wrong set of saturated sources can
    only underestimate the water level, so the true level is the maximum over all prefixes of the saturation order.
    """
    capacity = F.col("source_size") * max_passes
    weight = F.col("weight")
    weighted = sources.filter(weight > 0)
    total_capacity = weighted.agg(F.zeroifnull(F.sum(capacity))).first()[0]
    by_saturation_level_desc = range_partition_and_sort(
        weighted, [(capacity / weight).desc(), "queue"]
    )
    prefix_sums = by_saturation_level_desc.sum_before(
        {"capacity_before": capacity, "weight_before": weight}
    ).rows
    saturated_capacity = total_capacity - F.col("capacity_before") - capacity
    water_level = prefix_sums.agg(
        F.max((budget - saturated_capacity) / (F.col("weight_before") + weight))
    ).first()[0]
    target = F.when(
        weight > 0, F.least(capacity.cast("double"), weight * (water_level or 0.0))
    ).otherwise(0.0)
    return sources.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    sizes: DataFrame, budget: float, max_passes: int, seed: int
) -> DataFrame:
    size = F.col("size")
    queued = sizes.filter((size > 0) & (F.col("target") > 0)).drop("source_size")
    queued = queued.withColumn(
        "pass", F.explode(F.sequence(F.lit(1), F.lit(max_passes)))
    )
    shuffled = range_partition_and_sort(
        queued,
        ["pass", F.xxhash64("key", "pass", F.lit(seed)), "key", "row"],
        by=["queue"],
    )
    finish_time = (F.col("ahead") + size) / F.col("target")
    with_finish_time = shuffled.sum_before({"ahead": size}).rows.select(
        "row", "key", "queue", "size", finish_time.alias("finish")
    )
    schedule = (
        range_partition_and_sort(with_finish_time, ["finish", "queue"])
        .numbered("position", start=0)
        .sum_before({"ahead": size})
        .rows
    )
    return schedule.filter(F.col("ahead") + size <= budget).select(
        "position", "finish", "row", "key", "size"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_passes: int,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` has the columns ``source`` and ``weight``. A document is sampled at most ``max_passes`` times and is
    not repeated until its source is exhausted. Documents are never split, so a source can miss its target by about
    one document.

    Null is treated as a separate source. Sources without a positive weight and documents without words are never
    sampled. Duplicate rows count as separate documents. Ties in finish time are broken by source.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError(
            "The budget can't be negative, and at least one pass must be allowed"
        )
    # Wrap the source in a struct to make the join key null-safe.
    queue_key = F.struct(F.col("source").cast("string").alias("source")).alias("queue")
    word_count = (
        F.regexp_count(document_text(), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = checkpoint_with_row_ids(
        docs.select(document_key("source"), queue_key, word_count)
    )

    queue_weights = weights.groupBy(queue_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint_df(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(queue_weights, "queue", "left")
    )
    budget = float(
        budget_share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    )
    sizes = checkpoint_df(
        salted_join(
            doc_sizes,
            _with_targets(sources, budget, max_passes),
            "queue",
            spread_by="row",
        )
    )
    return Mix(docs, sizes, _build_schedule(sizes, budget, max_passes, seed))
