"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents that repeats once per epoch. A document's virtual
finish time is its queue's cumulative word count, including the document, divided by the source's
target. When sorted by finish time, every prefix of the stream matches the target proportions to
within one document per source. The stream is truncated at the word budget.

Documents are never split, and those without words (such as null texts) are never selected. Null is
treated as a regular source, and duplicate rows count as separate documents. Ties in finish time are
broken by id (nulls last), then by a hash of text and source. Texts count in full regardless of
length; the stream ends before the first one that exceeds the remaining budget. Other columns do not
affect the result, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from postlens.llm.documents import (
    DOC_KEY,
    join_results,
    with_doc_key,
    unwrap_rows,
    word_count,
)
from postlens.llm.ranges import with_running_totals
from postlens.llm.staging import Store, scratch_tables, store
from postlens.operators.groups import join_group_values

# Maps a source's name and index to its weight. Sources are indexed in code point order, nulls last.
WeightFunction = Callable[[Column, Column], Column]


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign `weights` to the sorted sources round-robin."""
    return lambda _, index: get(lit(list(weights)), (index % len(weights)).cast("int"))


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name. Sources with weight 0 are excluded from the mix."""

    def lookup_weight(source: Column, _: Column) -> Column:
        weight_map = create_map(*(lit(x) for item in weights.items() for x in item))
        return coalesce(try_element_at(weight_map, source), lit(default))

    return lookup_weight


@dataclass(frozen=True)
class MixConfig:
    """Split a budget of `budget_share` times the corpus word count across sources by `weights`.

    Each source is capped at `max_epochs` times its own word count. Any excess is redistributed to
    the other sources by weight.
    """

    weights: WeightFunction
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs a budget of 0 or more and at least one epoch"
            )


def build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

    All quantities are word counts.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        queues, budget = _build_source_queues(docs, config, scratch)
        stream = _build_mix_stream(queues, config, budget, scratch)
        selected_words = stream.groupBy("entry").agg(F.sum("size").alias("taken"))
        plan = queues.join(selected_words, "entry", "left").fillna({"taken": 0})
        columns = ["doc_id", "size", "source_size", "target", "taken", "queue.source"]
        return store(plan.select(columns))


def mix_documents(
    docs: DataFrame, config: MixConfig, position_col: str | None = None
) -> DataFrame:
    """Return the mixed dataset, with one row for each time a document is selected.

    If `position_col` is set, that column holds the row's consecutive, zero-based stream position.
    Rows with the same `doc_id`, `text` and `source` are all represented by an arbitrary one of them.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        queues, budget = _build_source_queues(docs, config, scratch)
        stream = store(
            _build_mix_stream(queues, config, budget, scratch).select(
                *DOC_KEY, "n_sent"
            )
        )
    mixed = join_results(with_doc_key(docs, "source").dropDuplicates(DOC_KEY), stream)
    return unwrap_rows(
        mixed, **({position_col: col("n_sent") - 1} if position_col else {})
    )


def _build_source_queues(
    docs: DataFrame, config: MixConfig, scratch: Store
) -> tuple[DataFrame, float]:
    """Return the per-source queues and the word budget.

    Each row has a unique `entry` id, its source's `target`, and `queued`, the cumulative word count
    of its queue up to and including the row.
    """
    source = col("row.source")
    entries = scratch(
        with_doc_key(docs, "source").select(
            *DOC_KEY,
            "row.doc_id",
            monotonically_increasing_id().alias("entry"),
            struct(source.isNull().alias("is_null"), source.alias("source")).alias(
                "queue"
            ),
            word_count(col("row.text")).alias("size"),
        )
    )
    sources, budget = _compute_source_targets(entries, config, scratch)
    sort_keys = ["queue", xxhash64(lit(config.seed), *DOC_KEY)]
    # Use one running total across all queues so a large source spans many range partitions.
    totals = with_running_totals(entries, sort_keys, scratch, words=col("size"))
    queues = join_group_values(totals, sources, ["queue"], "n_docs")
    return queues.withColumn("queued", col("words") - col("words_before")), budget


def _compute_source_targets(
    entries: DataFrame, config: MixConfig, scratch: Store
) -> tuple[DataFrame, float]:
    """Return each source's `target` and `words_before` offset, along with the word budget."""
    size = col("source_size")
    weight = col("weight")
    source_sizes = entries.groupBy("queue").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    indexed = with_running_totals(
        source_sizes, ["queue"], scratch, number=lit(1), words=size
    )
    raw_weight = config.weights(col("queue.source"), col("number") - 1).cast("double")
    sources = scratch(indexed.withColumn("weight", greatest(raw_weight, lit(0.0))))
    n_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    budget = config.budget_share * (n_words or 0)

    # Water-filling: sources reach their caps in this order. For each source, assume all earlier
    # ones are capped and compute the remaining budget per unit of remaining weight. The maximum
    # of these candidates is the true water level.
    cap = size * config.max_epochs
    cumulative = with_running_totals(
        sources.filter(weight > 0),
        [cap / weight, "queue"],
        scratch,
        limits=cap,
        weights=weight,
    )
    remaining_budget = budget - (col("limits") - cap)
    level = cumulative.agg(
        F.max(remaining_budget / (total_weight - col("weights") + weight))
    ).first()[0]
    target = least(cap.cast("double"), weight * (level or 0.0)).alias("target")
    words_before = (col("words") - size).alias("words_before")
    return sources.select("queue", size, "n_docs", target, words_before), budget


def _build_mix_stream(
    queues: DataFrame, config: MixConfig, budget: float, scratch: Store
) -> DataFrame:
    """Return the entries selected within the budget, one row per epoch, numbered by `n_sent`."""
    size = col("size")
    end_offset = col("epoch") * col("source_size") + col("queued")
    candidates = scratch(
        queues.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .filter((size > 0) & (end_offset - size < col("target")))
        .select(*DOC_KEY, "entry", size, (end_offset / col("target")).alias("finish"))
    )
    stream = with_running_totals(
        candidates, ["finish", *DOC_KEY], scratch, words=size, n_sent=lit(1)
    )
    return stream.filter(col("words") <= budget)
