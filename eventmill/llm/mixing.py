"""Weighted source mixing with exact word budgets.

Each source is ordered pseudorandomly by hash, and a running total of document sizes is computed in
that order. The mixture takes as many full epochs as fit in the source's budget, then fills the
remainder from a partial epoch, truncating the last document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.lots import assign_shuffle_keys
from eventmill.llm.rows import ROW_COL, pack_rows, unpack_rows
from eventmill.llm.texts import WORD_PATTERN, text_or_empty
from eventmill.operators.ordered import SlicedWindow, running_count

# Adds a ``weight`` column to a DataFrame with one row per source, keyed by ``name``.
WeightingStrategy = Callable[[DataFrame], DataFrame]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def weights_by_source(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightingStrategy:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    _validate_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        configured_weight = F.try_element_at(
            F.map_from_arrays(names, values), F.col("name")
        )
        return sources.withColumn(
            "weight", F.coalesce(configured_weight, F.lit(float(default)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed_sources = sources.withColumns(
            {"corpus": F.lit(0), "is_null": F.isnull("name")}
        )
        window = SlicedWindow(["corpus"], ["is_null", "name"])
        numbered = window.apply(keyed_sources, number=running_count(F.lit(1)))
        weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be finite numbers of at least 0")


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def plan_mixture(
    docs: DataFrame,
    weighting: WeightingStrategy,
    *,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add per-document ``size`` and ``taken``, and per-source ``source_size`` and ``target``.

    A budget of ``total_share`` times the corpus size is divided among sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources up to their caps. ``taken`` is how much of a document the mixture uses, including
    repeats; it sums to the rounded target for each source. Sizes are word counts unless ``size``
    supplies another measure, such as token counts.

    Null and empty texts have size 0 and are never sampled. A null source is treated as a separate
    source. Duplicate rows count separately, and rows with duplicate or null IDs are shuffled like
    any others. Results are deterministic for a given seed, regardless of input partitioning. Empty
    input produces empty output.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("the share and the number of epochs must not be negative")
    size = (
        word_count(text_col)
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    rows = assign_shuffle_keys(docs, seed, [id_col], source_col, text_col, size=size)
    ranges = materialize(
        rows.groupBy("source", "lot_range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    weighted = materialize(weighting(sources.withColumn("name", F.col("source.name"))))
    # Each source has a fixed number of ranges, so neither window grows with the source.
    source_window = Window.partitionBy("source").orderBy("lot_range")
    range_offsets = ranges.join(
        _with_target_sizes(weighted, total_share, max_epochs), "source"
    ).withColumn("start", F.sum("range_size").over(source_window) - F.col("range_size"))
    range_window = Window.partitionBy("source", "lot_range").orderBy("lot", "tie")
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A single projection above the window lets Spark prune unused fields before the shuffle.
    rows_with_offsets = rows.join(range_offsets, ["source", "lot_range"]).withColumn(
        "before", F.col("start") + running_total - F.col("size")
    )
    full_epochs = F.expr("budget div greatest(source_size, 1)")
    partial_epoch_size = F.expr(
        "least(greatest(budget % greatest(source_size, 1) - before, 0), size)"
    )
    return unpack_rows(
        rows_with_offsets,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=full_epochs * F.col("size") + partial_epoch_size,
    )


def _with_target_sizes(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size by water-filling.

    Increases the size per unit of weight until the total is allocated, subject to per-source caps.
    """
    max_size = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_size
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (total_share * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(F.col("weight") * scale, max_size)
            budget = F.round(target).cast("long").alias("budget")
            return sources.select(
                "source", "source_size", target.alias("target"), budget
            )
        scale = next_scale


def sample_mixture(plan: DataFrame, text_col: str = "text") -> DataFrame:
    """Build the mixture from a word-count plan, emitting each row once per ``epoch`` that uses it.

    The document that exhausts a source's budget is truncated after its last sampled word. ``size``
    is the word count of the returned text.
    """
    rows = pack_rows(plan.filter("taken > 0"), size=F.col("size"), taken=F.col("taken"))
    rows = rows.withColumn(
        "epoch", F.expr("explode(sequence(0, (taken - 1) div size))")
    )
    n_words = F.least(F.col("taken") - F.col("epoch") * F.col("size"), F.col("size"))
    text = F.col(ROW_COL)[text_col]
    truncated = F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )
    mixture = unpack_rows(
        rows,
        **{text_col: F.when(n_words < F.col("size"), truncated).otherwise(text)},
        size=n_words,
        epoch=F.col("epoch").cast("int"),
    )
    return mixture.drop("source_size", "target", "taken")
