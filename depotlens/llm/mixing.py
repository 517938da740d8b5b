"""Interleave sources according to target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``k``
of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before slot
``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so
after any number of slots, every source is less than one block away from its exact share.

The schedule repeats once every source is exactly at its share, so only one period is computed and
each block's slot is derived arithmetically. A period can be as long as the corpus, so it is split
into spans that are scheduled in parallel. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from depotlens.operators.partitioning import shuffle_partitions
from depotlens.sources.workspace import materialize

BLOCK_SIZE = 8192
MAX_SHARE = 0.05
# Maximum common denominator of normalized explicit weights. Default weights have no such limit.
MAX_PERIOD = 10_000
# Number of slots scheduled per span. Does not affect the resulting schedule.
_SLOTS_PER_SPAN = 1_000
# With default weights, sources smaller than 1/1000 of the corpus are pooled into one stream.
_MAX_OWN_WEIGHTS = 1_000
# Added to a range id so that it sorts after all other ranges in its stream.
_EXCESS_OFFSET = 1 << 48

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    max_share: float = MAX_SHARE,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign each document segment a position in a weighted mixture of the ``source`` values.

    ``weights`` need not sum to one. The ``None`` key covers all unlisted sources, including null,
    which are pooled into one stream. By default, sources are weighted by size, capped at the larger
    of ``max_share`` of the corpus and the mean source size. Null counts as one source and is pooled
    with the small sources in the ``None`` stream, each capped individually. ``size`` measures a
    document (in characters by default) and is clamped to at least one, even if null or zero. Each
    source is read up to ``epochs`` times, and the mixture ends when the first source is exhausted.

    Returns one row per ``document`` (a struct of the ``carry`` columns) and ``block`` that it
    overlaps in its ``stream``. The segment covers ``length`` units from ``start`` in the document
    and begins at ``offset`` in the block. Each block has its stream's ``weight``, a ``release``, a
    ``deadline`` and a ``slot``. The slot is null for leftover and zero-weight blocks.

    Ordering within a source depends only on ``doc_id`` and the seed, with size and text as
    tiebreakers. Rows with a null id and duplicate rows each get their own position. Deadline ties
    are broken by descending weight, then by source name. Empty input produces no rows.
    """
    spark = docs.sparkSession
    df = _assign_random_order(
        docs, length("text") if size is None else size, seed, carry
    )
    range_sizes = _sum_range_sizes(df)
    if weights is None:
        df, range_sizes, stream_sizes = _apply_source_cap(df, range_sizes, max_share)
        shares = _block_shares({None: 0, **stream_sizes}, block_size)
    else:
        shares = to_integer_shares({None: 0, **weights})

    stream_lookup = _create_literal_table(
        spark, [{"source": name} for name in shares], "source: string"
    )
    pooled_stream_id = lit(list(shares).index(None))

    def assign_stream_ids(table: DataFrame) -> DataFrame:
        joined = table.join(broadcast(stream_lookup), "source", "left").drop("source")
        return joined.withColumn("number", coalesce("number", pooled_stream_id))

    range_sizes = (
        assign_stream_ids(range_sizes)
        .groupBy("number", "range")
        .agg(F.sum("size").alias("size"))
    )
    usable_size = F.sum(when(col("range") < _EXCESS_OFFSET // 2, col("size"))).alias(
        "usable"
    )
    totals_df = range_sizes.groupBy("number").agg(
        struct(F.sum("size").alias("total"), usable_size)
    )
    totals = {stream_id: row.asDict() for stream_id, row in totals_df.collect()}
    streams = [
        {"stream": name, "share": share, "total": 0, "usable": 0}
        | totals.get(stream_id, {})
        for stream_id, (name, share) in enumerate(shares.items())
    ]
    fields = "stream: string, share: bigint, total: bigint, usable: bigint"
    streams = _create_literal_table(spark, streams, fields)
    with_offsets = _add_stream_offsets(assign_stream_ids(df), range_sizes).join(
        broadcast(streams), "number"
    )
    num_blocks = expr(
        f"(usable * {epochs} + {block_size - 1}) div {block_size} AS blocks"
    )
    segments = _split_into_blocks(with_offsets, block_size, epochs)
    return _assign_schedule_slots(
        segments, streams.select("*", num_blocks), list(shares.values())
    )


def mixed_documents(schedule: DataFrame) -> DataFrame:
    """Return the full documents that start within the mixture, in order, with their columns."""
    first_segments = materialize(
        schedule.filter("start = 0 AND slot IS NOT NULL").select(
            "slot", "offset", "document"
        )
    )
    return first_segments.orderBy("slot", "offset").select("document.*")


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert ``weights`` to the smallest integers with the same ratios, in descending order."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    total = sum(weights.values()) or 1
    ratios = {
        k: Fraction(w / total).limit_denominator(MAX_PERIOD**2)
        for k, w in weights.items()
    }
    period = math.lcm(*(fraction.denominator for fraction in ratios.values()))
    if period > MAX_PERIOD:
        raise ValueError(f"round the weights to whole parts of {MAX_PERIOD} or fewer")
    return _sort_shares_descending(
        {name: int(fraction * period) for name, fraction in ratios.items()}
    )


def build_period_schedule(
    spark: SparkSession, shares: list[int], span_size: int = _SLOTS_PER_SPAN
) -> DataFrame:
    """Return the slot (``place``) of each block (``turn``) per stream (``number``) in one period."""
    period = sum(shares)
    if (max(shares) + 1) * (period + 1) >= 1 << 63:
        raise ValueError(
            "too many blocks for 64-bit deadlines: use a larger block size"
        )
    shares_array = expr(f"array({', '.join(f'{share}L' for share in shares)})")
    # A block is released once its stream would otherwise be behind its share at the end of the slot.
    earliest_deadline_expr = f"""array_min(transform(plan.done, (done, number) -> if(
        done * {period} < (place + 1) * shares[number],
        struct(((done + 1) * {period} + shares[number] - 1) div shares[number] AS due,
            number, done AS turn, place),
        NULL)))"""
    assignments_expr = f"""aggregate(
        sequence(first, least(first + {span_size}, {period}) - 1),
        struct(done, array_repeat(struct(0L AS due, 0 AS number, 0L AS turn, 0L AS place), 0)
            AS winners),
        (plan, place) -> transform(array({earliest_deadline_expr}), winner -> struct(
            transform(plan.done, (done, number) -> done + int(number = winner.number)) AS done,
            concat(plan.winners, array(winner)) AS winners))[0],
        plan -> plan.winners)"""
    num_partitions = max(
        min(math.ceil(period / span_size), shuffle_partitions(spark)), 1
    )
    spans = (
        spark.range(0, period, span_size, num_partitions)
        .toDF("first")
        .withColumn("shares", shares_array)
    )
    return (
        _count_blocks_before_spans(spans, period, span_size, num_partitions)
        .withColumn("shares", shares_array)
        .selectExpr(f"inline({assignments_expr})")
        .select("place", "number", "turn")
    )


def _count_blocks_before_spans(
    spans: DataFrame, period: int, span_size: int, num_partitions: int
) -> DataFrame:
    """Count each stream's scheduled blocks (``done``) before the ``first`` slot of each span.

    No slot is idle, so the backlog before a slot (released blocks minus elapsed slots) can be
    computed without a schedule. Only a stream's latest released block can still be pending, in
    which case it has occupied a position in every backlog since its release. ``room`` is the
    smallest of those backlogs. Assigning backlog positions in descending deadline order yields
    exactly the blocks that earliest-deadline-first scheduling leaves pending.
    """
    backlogs_expr = f"""transform(
        sequence(first, greatest(first - {span_size - 1}, 0), -1L),
        slot -> aggregate(shares, -slot, (n, share) -> n + (share * slot + {period - 1})
            div {period}))"""
    free_position_expr = "array_max(filter(state.free, seat -> seat <= block.room))"
    scheduled_counts_expr = f"""aggregate(
        sort_array(blocks, false),
        struct(sequence(1, size(blocks)) AS free, sort_array(counts).released AS done),
        (state, block) -> transform(array({free_position_expr}), taken -> if(taken IS NULL, state, struct(
            array_remove(state.free, taken) AS free,
            transform(state.done, (n, number) -> n - int(number = block.number)) AS done)))[0],
        state -> state.done)"""
    age_expr = f"coalesce(first - turn * {period} div nullif(share, 0), 0)"
    return (
        spans.withColumn("backlogs", expr(backlogs_expr))
        .selectExpr("first", "backlogs", "posexplode(shares) AS (number, share)")
        .withColumn("turn", expr(f"share * first div {period}"))
        .selectExpr(
            *("first", "number", "turn"),
            f"(share * first + {period - 1}) div {period} AS released",
            f"((turn + 1) * {period} + share - 1) div nullif(share, 0) AS due",
            f"array_min(slice(backlogs, 1, int(least({age_expr}, {span_size})))) AS room",
        )
        .withColumn(
            "room", expr("min(room) OVER (PARTITION BY number, turn ORDER BY first)")
        )
        .repartition(num_partitions, "first")
        .groupBy("first")
        .agg(
            collect_list(struct("due", "number", "room")).alias("blocks"),
            collect_list(struct("number", "released")).alias("counts"),
        )
        .selectExpr("first", f"{scheduled_counts_expr} AS done")
    )


def _assign_random_order(
    docs: DataFrame, size: Column, seed: int, carry: Sequence[str]
) -> DataFrame:
    """Add a random sort key (``order``) and its ``range`` bucket, used to partition large sources."""
    range_bits = (16 * shuffle_partitions(docs.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    return docs.select(
        struct(*carry).alias("document"),
        col("source").cast("string"),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
        sort_key.alias("order"),
        xxhash64("text").alias("version"),
        shiftright(sort_key, 64 - range_bits).alias("range"),
    )


def _sum_range_sizes(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("source", "range").agg(F.sum("size").alias("size")))


def _apply_source_cap(
    df: DataFrame, range_sizes: DataFrame, max_share: float
) -> tuple[DataFrame, DataFrame, Weights]:
    """Return rows and range sizes with each stream's excess last, plus the capped stream sizes."""
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    corpus_size, num_sources = source_sizes.agg(F.sum("size"), F.count("*")).first()
    if not num_sources:
        return df, range_sizes, {}
    cap = max(corpus_size * max_share, corpus_size / num_sources)
    has_own_stream = isnotnull("source") & (
        col("size") >= corpus_size / _MAX_OWN_WEIGHTS
    )
    streams = source_sizes.groupBy(when(has_own_stream, col("source"))).agg(
        F.sum("size"), F.max("size")
    )
    stream_sizes = {}
    for name, size, max_source_size in streams.collect():
        if name is None and max_source_size > cap:
            df = _move_excess_to_end(df, range_sizes, cap)
            range_sizes = _sum_range_sizes(df)
            pooled_ranges = range_sizes.join(
                source_sizes.filter(has_own_stream), "source", "left_anti"
            )
            size = (
                pooled_ranges.filter(col("range") < _EXCESS_OFFSET // 2)
                .agg(F.sum("size"))
                .first()[0]
            )
        stream_sizes[name] = size if name is None else min(size, cap)
    return df, range_sizes, stream_sizes


def _move_excess_to_end(df: DataFrame, range_sizes: DataFrame, cap: float) -> DataFrame:
    """Move rows starting past their source's cap to the end so they don't displace other sources."""
    # Wrap the join key in a struct to make the join null-safe.
    source_key = struct("source").alias("number")
    with_offsets = _add_stream_offsets(
        df.select("*", source_key), range_sizes.select("*", source_key)
    )
    shift = when(col("before") >= cap, _EXCESS_OFFSET).otherwise(0)
    return with_offsets.withColumn("range", col("range") + shift).select(df.columns)


def _block_shares(stream_sizes: Weights, block_size: int) -> dict[str | None, int]:
    """Return shares exactly proportional to block counts, so that all streams end together."""
    block_counts = {
        name: math.ceil(size / block_size) for name, size in stream_sizes.items()
    }
    num_periods = math.gcd(*block_counts.values()) or 1
    return _sort_shares_descending(
        {name: count // num_periods for name, count in block_counts.items()}
    )


def _sort_shares_descending(shares: dict[str | None, int]) -> dict[str | None, int]:
    sorted_names = sorted(shares, key=lambda name: (-shares[name], name is None, name))
    return {name: shares[name] for name in sorted_names}


def _create_literal_table(
    spark: SparkSession, rows: list[dict], fields: str
) -> DataFrame:
    """Build a DataFrame that embeds ``rows`` as a query plan literal, indexed by ``number``."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")
    indexed_rows = spark.range(1, numPartitions=1).select(
        posexplode(parsed).alias("number", "row")
    )
    return indexed_rows.select("number", "row.*")


def _add_stream_offsets(df: DataFrame, range_sizes: DataFrame) -> DataFrame:
    """Add each row's offset in its stream (``before``) using a prefix sum partitioned by range."""

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    stream_window = Window.partitionBy("number").orderBy("range")
    range_window = Window.partitionBy("number", "range").orderBy(
        "order", "size", "version"
    )
    range_offsets = range_sizes.select(
        "number", "range", sum_preceding_sizes(stream_window).alias("base")
    )
    with_offsets = df.withColumn("before", sum_preceding_sizes(range_window)).join(
        range_offsets, ["number", "range"]
    )
    return with_offsets.withColumn("before", col("base") + col("before"))


def _split_into_blocks(df: DataFrame, block_size: int, epochs: int) -> DataFrame:
    blocks_expr = f"explode(sequence(first div {block_size}, (first + size - 1) div {block_size}))"
    # In the pooled stream, rows over the cap come after all epochs of the other rows.
    start_offset_expr = f"""before + if(before < usable, epoch * usable,
        {epochs - 1} * usable + epoch * (total - usable))"""
    return (
        df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("first", expr(start_offset_expr))
        .withColumn("block", expr(blocks_expr))
        .withColumn("start", expr(f"greatest(block * {block_size} - first, 0)"))
        .withColumn("offset", expr(f"first + start - block * {block_size}"))
        .withColumn("length", expr(f"least(size - start, {block_size} - offset)"))
    )


def _assign_schedule_slots(
    segments: DataFrame, streams: DataFrame, shares: list[int]
) -> DataFrame:
    period = sum(shares)
    # The mixture ends at the first slot assigned to an exhausted stream.
    exhausted_slot_expr = (
        f"if(turn = blocks % share, blocks div share * {period} + place, NULL)"
    )
    slots = materialize(build_period_schedule(streams.sparkSession, shares))
    end_slot = (
        slots.join(broadcast(streams), "number")
        .agg(expr(f"min({exhausted_slot_expr})"))
        .first()[0]
    )
    return (
        segments.withColumn("share", expr("nullif(share, 0)"))
        .withColumn("turn", expr("block % share"))
        .join(slots, ["number", "turn"], "left")
        .withColumn("slot", expr(f"block div share * {period} + place"))
        .selectExpr(
            *("document", "stream", "epoch", "block", "start", "length", "offset"),
            f"coalesce(share / {period or 1}, 0D) AS weight",
            f"block * {period} div share AS release",
            f"((block + 1) * {period} + share - 1) div share AS deadline",
            f"if(slot < {end_slot or 0}, slot, NULL) AS slot",
        )
    )
