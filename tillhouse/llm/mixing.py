"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are aggregated per source, and each source's target size determines its sampling rate. A document is emitted
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate. Texts are only shuffled
when there are too many sources to broadcast, and no source is forced through a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import quoted, unique_column_name
from tillhouse.llm.corpus import text_or_empty, split_words
from tillhouse.operators.ordering import with_running_total
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much is sampled from each source.

    Attributes:
        weights: Either a mapping from source name to weight, where unlisted sources get weight 0, or a sequence that
            is cycled over the sources in code point order, nulls last.
        total: Target size of the mix, as a multiple of the corpus size.
        max_rate: Maximum sampling rate per source. A capped source's shortfall is redistributed to the others by
            weight. If all sources are capped, the mix is smaller than requested.
        seed: Seed for selecting the documents that get an extra copy from the fractional part of the rate.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.total, self.max_rate) < 0:
            raise ValueError("A mix needs weights, and nothing in it may be negative")


def with_sample_counts(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    output_col: str = "mix",
) -> DataFrame:
    """Add a struct with each row's ``size`` and ``copies`` and its source's ``source_size``, ``target`` and ``rate``.

    The struct is written to ``output_col``. ``size`` defaults to the word count; a token count column also works, and
    nulls count as 0. A source of size 0 gets no copies. Sampling is deterministic: it depends on the seed and the id,
    or the text when the id is null. Duplicate rows each count towards their source and get the same number of copies.
    """
    size = F.zeroifnull(
        F.size(split_words(text_or_empty())) if size is None else size
    ).cast("long")
    source = F.col("source").cast("string")
    key_col = unique_column_name("source_key", docs)
    allocation_col = unique_column_name("share", docs)
    # The hashed join key is non-null and bounded in length, so the number of sources bounds the lookup table's size.
    source_key = F.coalesce(F.md5(source), F.lit(""))

    totals = docs.groupBy(source.alias("source")).agg(
        F.sum(size).alias("source_size"), F.count("*").alias("count")
    )
    sources = materialize(totals.withColumn(key_col, source_key))
    allocations = _with_sampling_targets(_with_weights(sources, config.weights), config)
    allocations = allocations.select(
        key_col, F.struct("source_size", "target", "rate").alias(allocation_col)
    )
    joined = lookup_join(
        docs.withColumn(key_col, source_key),
        allocations,
        [key_col],
        sources.count(),
        key_rows=sources,
    )

    rate = F.col(allocation_col).rate
    doc_hash = F.xxhash64(
        F.lit(config.seed), "doc_id", F.when(F.isnull("doc_id"), text_or_empty())
    )
    uniform_draw = F.shiftrightunsigned(doc_hash, 11) / float(2**53)
    copies = (F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("int")).cast(
        "int"
    )
    sample_info = (
        F.col(allocation_col).withField("size", size).withField("copies", copies)
    )
    return joined.withColumn(output_col, sample_info).drop(key_col, allocation_col)


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, emitting each row of ``docs`` unchanged as often as ``with_sample_counts`` specifies."""
    mix_col = unique_column_name("mix", docs)
    with_counts = with_sample_counts(docs, config, size, mix_col)
    exploded = with_counts.withColumn(
        mix_col, F.explode(F.array_repeat(F.lit(0), F.col(mix_col).copies))
    )
    return exploded.select(*map(quoted, docs.columns))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    flagged = sources.withColumns({"unnamed": F.isnull("source"), "one": F.lit(1)})
    numbered = with_running_total(flagged, [], ["unnamed", "source"], "one")
    weight_array = F.lit([float(weight) for weight in weights])
    weight_idx = ((F.col("running_total") - 1) % len(weights)).cast("int")
    return numbered.select(*sources.columns, weight_array[weight_idx].alias("weight"))


def _with_sampling_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target = min(limit, scale * weight)`` and ``rate``, choosing the scale so that targets sum to the total.

    This is weighted water-filling: sources reach their limits in ascending order of ``limit / weight``. For each
    source, assuming that exactly the preceding sources are capped gives a lower bound on the scale. The bound is exact
    for one source, so the maximum over all sources is the solution.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * float(config.max_rate)
    corpus_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    weighted = sources.filter(weight > 0).withColumns(
        {"limit": limit, "full_at": limit / weight}
    )
    for name in ("limit", "weight"):
        weighted = with_running_total(weighted, [], ["full_at", "source"], name)
        weighted = weighted.withColumn(
            f"{name}_before", F.col("running_total") - F.col(name)
        ).drop("running_total")
    remaining = (corpus_size or 0) * float(config.total) - F.col("limit_before")
    scale = weighted.agg(
        F.max(F.try_divide(remaining, (total_weight or 0.0) - F.col("weight_before")))
    ).first()[0]

    target = F.least(limit, weight * (scale or 0.0))
    return sources.withColumns(
        {"target": target, "rate": F.zeroifnull(F.try_divide(target, "source_size"))}
    )
