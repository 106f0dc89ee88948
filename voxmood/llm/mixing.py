"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is a fixed-size sample, measured in words: documents are ranked by random odds divided
by their inclusion odds, and selected in that order while doing so moves the total closer to the
target. Every source thus ends up within half a document of its target, which independent sampling
cannot guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from voxmood.functions.randomness import uniform
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import prepare_documents
from voxmood.operators.ordered import add_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_EPSILON = 1e-12


def mix_sources(
    docs: DataFrame,
    weight: Column,
    priority: Column | None = None,
    columns: Sequence[str] = (),
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    A fraction ``share`` of all words is allocated to sources by ``weight``, an expression over
    ``source`` and its zero-based ``position`` in code point order. Null counts as a separate source
    and sorts last. Each target is capped at ``max_copies`` times the source's size, and the excess
    is redistributed by weight. Within a source, inclusion probabilities are proportional to
    ``priority``, an expression over ``size`` and the documents' ``columns``, or uniform if omitted.

    Null or negative weights and priorities are treated as 0. Texts with no words get no copies.
    Sampling is deterministic: random values are hashes of ``seed`` and the id, and ties go to the
    smaller id. See ``voxmood.llm`` for how null ids, duplicate ids and extra columns are handled.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    priority = greatest(lit(0.0), lit(1.0) if priority is None else priority)
    doc_sizes_df = prepare_documents(docs, ["source", *columns]).withColumn(
        "size", word_count
    )
    doc_sizes_df = store(
        doc_sizes_df.select("doc_id", "source", "size", priority.alias("priority"))
    )
    sources_df = store(_source_targets(doc_sizes_df, weight, share, max_copies))
    joined_df = doc_sizes_df.join(
        sources_df, doc_sizes_df["source"].eqNullSafe(sources_df["source"])
    ).drop("source")

    base_copies = floor(zeroifnull(try_divide("target", "source_size")))
    remaining_words = col("target") - base_copies * col("source_size")
    inclusion_prob = zeroifnull(
        try_divide(remaining_words * col("priority"), "priority_mass")
    )
    inclusion_prob = least(greatest(inclusion_prob, lit(_EPSILON)), lit(1 - _EPSILON))
    rank = _log_odds(uniform("mix", seed, col("doc_id"))) - _log_odds(inclusion_prob)
    ranked_df = joined_df.withColumn("order", struct(rank.alias("rank"), "doc_id"))
    # The log odds follow a logistic distribution, so block size and count stay near sqrt(rows).
    block = floor(col("order.rank") * sqrt("documents") / 8)
    running_totals_df = add_running_totals(
        ranked_df, ["position"], "order", block, sums={"so_far": col("size")}
    )

    is_sampled = col("so_far") - col("size") / 2 < remaining_words
    copies = (
        when(col("size") > 0, base_copies + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return running_totals_df.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def repeat_documents(docs: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in ``mix_df``, adding a 1-based ``copy`` index."""
    copy_numbers = sequence(lit(1), "copies").alias("copy")
    selected_df = docs.drop("copy").join(
        mix_df.where("copies > 0").select("doc_id", copy_numbers), "doc_id"
    )
    return selected_df.withColumn("copy", explode("copy"))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _source_targets(
    doc_sizes_df: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count. Windows run over sources only, not documents.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assume all earlier ones are saturated and divide the remaining words by the remaining weight.
    The maximum of these levels gives the correct allocation.
    """
    # Sum as decimals so that the result does not depend on row order.
    priority_mass = F.sum((col("priority") * col("size")).cast("decimal(38, 9)")).cast(
        "double"
    )
    sources_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        priority_mass.alias("priority_mass"),
    )
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources_df = sources_df.withColumn("position", position)
    sources_df = sources_df.withColumn(
        "weight", greatest(lit(0.0), weight.cast("double"))
    )

    capacity = max_copies * col("source_size")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "position"
    )
    preceding_capacity = F.sum(capacity).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = share * F.sum("source_size").over(global_window) - zeroifnull(
        preceding_capacity
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(
        capacity, zeroifnull(F.max("level").over(global_window)) * col("weight")
    )
    return levels_df.withColumn("target", target).drop("level", "weight")
