"""Interleave sources at target weights using a proportionate-fair schedule (Baruah et al., 1996).

Each source is a shuffled stream of document blocks. For weight `w`, block `j` (zero-based) is released at slot
`floor(j / w)` and due by slot `ceil((j + 1) / w)`. Each slot is assigned the released block with the earliest deadline.
No deadline is missed, so after any `t` slots each source's block count differs from `w * t` by less than one.

With integer weights, the schedule's period is their sum. One period depends only on the weights, and only the prefix
needed for the documents is computed. Spark repeats it across the documents using built-in expressions.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tidebook.operators.rows import collect_bounded, create_literal_df, union_all
from tidebook.sources.scratch import materialize

BLOCK_DOCS = 8
# Weight of the smallest source. Reduced if needed to keep the sum of all weights near `LONG_PERIOD`.
MIN_WEIGHT = 1000
LONG_PERIOD = 500_000
# The number of sources is capped because each one adds a row to a broadcast table.
MAX_SOURCES = 1_000_000
# Longer schedules are materialized in chunks of this many slots instead of being inlined in the query plan.
PIECE_SLOTS = 500_000
# Target rows per shard when assigning row numbers within a source, and the minimum number of shard id bits.
SHARD_ROWS = 20_000
MIN_SHARD_BITS = 8
# A shard can only exceed this size through skew from duplicate or null ids.
MAX_SHARD_ROWS = 100_000

SCHEDULE_COLUMNS = (
    "target_weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, least: int | None = None
) -> dict[str | None, int]:
    """Return integer weights proportional to each source's row count raised to `exponent`.

    An exponent of 1 keeps the original proportions, and 0 weights all sources equally. Weights are scaled so that the
    smallest source gets `least`, so none is clamped to a minimum and the rounding error is at most half a block per
    period. A larger `least` gives more precise weights but a longer period to compute.
    """
    raw_weights = {
        source: size**exponent for source, size in _count_rows_by_source(docs).items()
    }
    min_raw_weight = min(raw_weights.values(), default=1)
    total = math.fsum(raw_weights.values()) or 1
    least = least or min(MIN_WEIGHT, math.ceil(LONG_PERIOD * min_raw_weight / total))
    return {
        source: round(least * raw_weight / min_raw_weight)
        for source, raw_weight in raw_weights.items()
    }


def build_fair_schedule(
    weights: Sequence[int], n_slots: int | None = None
) -> list[list[int]]:
    """Return the slots assigned to each positive weight in one period, or in its first `n_slots` slots.

    Deadline ties are broken by position in `weights`.
    """
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    released_at = defaultdict(list, {0: list(range(len(weights)))})
    ready_queue: list[tuple[int, int]] = []
    for slot in range(period if n_slots is None else min(period, n_slots)):
        for stream in released_at.pop(slot, ()):
            deadline = -(-(len(slots[stream]) + 1) * period // weights[stream])
            heapq.heappush(ready_queue, (deadline, stream))
        _, stream = heapq.heappop(ready_queue)
        slots[stream].append(slot)
        released_at[
            max(slot + 1, len(slots[stream]) * period // weights[stream])
        ].append(stream)
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    block_docs: int = BLOCK_DOCS,
    n_blocks: int | None = None,
    seed: int = 0,
    max_shard_rows: int = MAX_SHARD_ROWS,
) -> DataFrame:
    """Schedule `docs` (`doc_id`, `source`, ...) into a mix of `n_blocks` blocks, by default `ceil(rows / block_docs)`.

    Returns all input columns plus `SCHEDULE_COLUMNS`, which replace any with the same name. Rows flagged `in_mix` have
    unique, consecutive `position` values from 0. A source with too few documents for its weight repeats in the next
    `epoch`; excess documents are scheduled past the end of the mix. Every input row is returned at least once.

    A null source is treated as a regular source, keyed by None in `weights`. Rows from a source without a positive
    weight are not `in_mix` and have a null schedule. Each source is ordered by a hash of `seed` and `doc_id`; rows with
    duplicate or null ids are adjacent, ordered by a hash of their other numeric and string columns. Groups larger than
    `max_shard_rows` are numbered across multiple tasks, which does not affect the result.
    """
    sources = sorted(
        (name for name in weights if weights[name] > 0),
        key=lambda name: (name is None, name),
    )
    divisor = math.gcd(*(weights[name] for name in sources))
    shares = [weights[name] // divisor for name in sources]
    period = max(sum(shares), 1)
    row_counts = _count_rows_by_source(docs)
    n_rows = sum(row_counts.values())
    n_blocks = -(-n_rows // block_docs) if n_blocks is None else n_blocks
    full_periods, remainder = divmod(n_blocks, period)
    block_counts = (-(-row_counts.get(name, 0) // block_docs) for name in sources)
    last_deadlines = (
        -(-count * period // share)
        for count, share in zip(block_counts, shares, strict=True)
    )
    slots = build_fair_schedule(shares, max([n_blocks, *last_deadlines]))

    spark = docs.sparkSession
    quotas = (
        block_docs * (full_periods * len(offsets) + bisect_left(offsets, remainder))
        for offsets in slots
    )
    streams_df = create_literal_df(
        spark,
        {"name": "string", "stream": "long", "share": "long", "quota": "long"},
        zip(sources, range(len(sources)), shares, quotas, strict=True),
    )
    rows_df = docs.drop(*SCHEDULE_COLUMNS).select(F.struct("*").alias("row"))
    rows_df = rows_df.join(
        F.broadcast(streams_df), F.expr("string(row.source) <=> name"), "left"
    )
    scheduled_df = (
        _add_stream_row_numbers(
            rows_df.fillna({"stream": -1}), seed, n_rows, max_shard_rows
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, greatest(0L, (quota - 1 - number) div size))) AS epoch",
        )
        .selectExpr("*", "epoch * size + number AS draw")
        .selectExpr("*", f"draw div {block_docs} AS block")
        .selectExpr(
            "*",
            "block % share AS turn",
            f"(block div share) * {period} AS period_start",
        )
        .join(_build_slot_offsets(spark, slots), ["stream", "turn"], "left")
        .selectExpr("*", "period_start + offset AS slot")
    )
    return scheduled_df.selectExpr(
        "row.*",
        f"coalesce(share / {period}, 0D) AS target_weight",
        "nvl2(slot, epoch, NULL) AS epoch",
        "nvl2(slot, block, NULL) AS block",
        f"period_start + turn * {period} div share AS release",
        f"period_start + ((turn + 1) * {period} + share - 1) div share AS deadline",
        "slot",
        f"slot * {block_docs} + draw % {block_docs} AS position",
        "coalesce(draw < quota, false) AS in_mix",
    )


def _count_rows_by_source(docs: DataFrame) -> dict[str | None, int]:
    return dict(
        collect_bounded(
            docs.groupBy(F.col("source").cast("string")).count(), "sources", MAX_SOURCES
        )
    )


def _build_slot_offsets(
    spark: SparkSession, slots: Sequence[Sequence[int]]
) -> DataFrame:
    """Map each `stream` and `turn` to its `offset` in the period. Broadcast a single chunk; otherwise materialize."""
    entries = (
        (stream, turn, offset)
        for stream, offsets in enumerate(slots)
        for turn, offset in enumerate(offsets)
    )

    def build_chunk() -> DataFrame:
        chunk_df = create_literal_df(
            spark,
            {"turns": "array<array<long>>"},
            [[list(islice(entries, PIECE_SLOTS))]],
        )
        return chunk_df.selectExpr("explode(turns) AS t").selectExpr(
            "t[0] AS stream", "t[1] AS turn", "t[2] AS offset"
        )

    n_chunks = -(-sum(map(len, slots)) // PIECE_SLOTS)
    return (
        F.broadcast(build_chunk())
        if n_chunks < 2
        else union_all(materialize(build_chunk()) for _ in range(n_chunks))
    )


def _add_stream_row_numbers(
    df: DataFrame, seed: int, n_rows: int, max_shard_rows: int
) -> DataFrame:
    """Add each row's zero-based `number` in its stream's shuffled order, and the stream's `size`.

    A window over a whole stream would put the largest source in one task. Instead, rows are sharded by the leading bits
    of their sort hash and numbered within each shard, so only the shard sizes are summed per stream.
    """
    shard_bits = max(MIN_SHARD_BITS, (n_rows // SHARD_ROWS).bit_length())
    fields = df.schema["row"].dataType
    hash_cols = (
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType | StringType)
    )
    id_hash = F.xxhash64(F.lit(seed), "row.doc_id")
    row_hash = F.xxhash64(*(F.col("row")[name] for name in hash_cols))
    sharded_df = df.withColumns(
        {
            "lot": id_hash,
            "content": row_hash,
            "shard": F.shiftrightunsigned(id_hash, 64 - shard_bits),
        }
    )
    split_df = _split_oversized_shards(sharded_df, max_shard_rows)
    partition_cols = ["stream", "shard", "piece"]

    stream_window = Window.partitionBy("stream")
    offsets = (
        split_df.groupBy(*partition_cols)
        .count()
        .select(
            *partition_cols,
            (
                F.sum("count").over(stream_window.orderBy("shard", "piece"))
                - F.col("count")
            ).alias("before"),
            F.sum("count").over(stream_window).alias("size"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("lot", "content")
    )
    return split_df.join(offsets, partition_cols).withColumn(
        "number", F.col("before") + row_number - 1
    )


def _split_oversized_shards(df: DataFrame, max_shard_rows: int) -> DataFrame:
    """Add a `piece` id within each shard. Oversized shards are range-partitioned; all others are a single piece."""
    shard_keys = ["stream", "shard"]
    oversized_shards = materialize(
        df.groupBy(*shard_keys).count().filter(F.col("count") > max_shard_rows)
    )
    unsplit_df = df.withColumn("piece", F.lit(0))
    if oversized_shards.isEmpty():
        return unsplit_df
    # Row ids let identical rows be split across partitions. Materializing keeps them stable across task retries.
    skewed_df = materialize(
        df.join(oversized_shards, shard_keys, "left_semi").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    repartitioned_df = skewed_df.repartitionByRange(
        "stream", "lot", "content", "serial"
    ).drop("serial")
    split_df = materialize(repartitioned_df.withColumn("piece", F.spark_partition_id()))
    return unsplit_df.join(oversized_shards, shard_keys, "left_anti").unionByName(
        split_df
    )
