"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Time is cut into turns, and each turn hands out one block of rows. With weight w,
the j-th block of a source may not come before turn floor(j / w) and must come
before turn ceil((j + 1) / w). Serving, of the blocks that may come, the one due
first keeps every source within one block of its share at every turn.

Two sources alone have a closed form: of each ``a + b`` turns the first takes those at
which ``floor(turn * a / (a + b))`` grows, and the second takes the others. Pairs of pairs
share turns in the same way, so any number of sources can stand in one place of the cycle.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.numbering import number_rows
from ledgerline.sources.tables import read_table

BLOCK_ROWS = 64
# Turns of a cycle for each seat, on average: enough for shares in whole turns to be close.
SEAT_TURNS = 16


def turns_of_a_cycle(shares: list[int]) -> list[tuple[int, int, int]]:
    """(source, block, turn) for one cycle of ``sum(shares)`` turns, sources named by position.

    After a cycle each source has had exactly its share of blocks, so the same
    cycle repeats for ever and its length depends on the weights alone.
    """
    cycle = sum(shares)
    released: dict[int, list[tuple[int, int, int]]] = {}
    for source, share in enumerate(shares):
        for block in range(share):
            due = -(-(block + 1) * cycle // share)
            released.setdefault(block * cycle // share, []).append((due, source, block))
    waiting: list[tuple[int, int, int]] = []
    served = []
    for turn in range(cycle):
        for job in released.get(turn, []):
            heapq.heappush(waiting, job)
        _, source, block = heapq.heappop(waiting)
        served.append((source, block, turn))
    return served


def mix(rows: DataFrame, source: str, shares: dict[str | None, int], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``turn`` and ``place``: read in that order, sources come in their shares.

    ``shares`` are whole numbers, such as percentages; their sum is the number of
    turns in a cycle. Every row stays: when a source runs out, the others go on
    without it and its turns stay empty. Rows of a source without a share, or with
    a share of 0, have a null turn. Null is a source like any other. Keep ``rows``
    narrow, as ``number_rows`` asks.
    """
    if any(share < 0 for share in shares.values()):
        raise ValueError("shares must not be negative")
    return _take_turns(_in_blocks(rows, source, block_rows), source, shares).select(*rows.columns, "turn", "place")


def _in_blocks(rows: DataFrame, source: str, block_rows: int) -> DataFrame:
    """``rows`` with the number of their block in their source, ``_nth``, and their ``place`` in it."""
    row = F.col("_row")
    return number_rows(rows, source, "_row").select(
        *rows.columns, F.floor(row / block_rows).alias("_nth"), (row % block_rows).cast("int").alias("place")
    )


def _take_turns(blocks: DataFrame, source: str, shares: dict[str | None, int]) -> DataFrame:
    """``blocks`` with the ``turn`` of each source's ``_nth`` block."""
    names = [name for name, share in shares.items() if share > 0]
    served = turns_of_a_cycle([shares[name] for name in names])
    spark = blocks.sparkSession
    share = spark.createDataFrame([(name, shares[name]) for name in names], "_name string, _share long")
    cycle = spark.createDataFrame(
        [(names[s], block, turn) for s, block, turn in served], "_source string, _block long, _turn long"
    )
    # Both tables have at most one row for each turn of a cycle.
    shared = blocks.join(F.broadcast(share), F.col(source).eqNullSafe(F.col("_name")), "left")
    due = F.col(source).eqNullSafe(F.col("_source")) & (F.col("_nth") % F.col("_share") == F.col("_block"))
    return shared.join(F.broadcast(cycle), due, "left").withColumn(
        "turn", F.floor(F.col("_nth") / F.col("_share")) * len(served) + F.col("_turn")
    )


def _whole_shares(weights: list[float], turns: int) -> list[int]:
    """Shares of about ``turns`` turns in proportion to ``weights``, at least 1 each."""
    total = sum(weights)
    return [max(1, round(turns * weight / total)) for weight in weights]


def tempered_shares(rows: DataFrame, source: str, exponent: float = 0.5, turns: int = 1000) -> dict[str | None, int]:
    """Shares in proportion to each source's row count raised to ``exponent``, every source at least 1.

    An exponent under 1 gives small sources more than their size. There may be at
    most ``turns`` sources; more are an error.
    """
    sizes = rows.groupBy(source).count().limit(turns + 1).collect()
    if len(sizes) > turns:
        raise ValueError(f"more than {turns} sources; pass shares for groups of them")
    ordered = sorted(sizes, key=lambda row: (row[0] is None, row[0]))
    return dict(zip((row[0] for row in ordered), _whole_shares([row["count"] ** exponent for row in ordered], turns)))


def mix_all(rows: DataFrame, source: str, turns: int = 1000, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``turn`` and ``place`` in a mix of all sources.

    Each source's share is in proportion to the square root of its row count. Sources are
    numbered and dealt to seats, which take turns by their sources' joint shares in cycles
    of about ``turns``; the sources of a seat split its turns in pairs, and pairs of pairs,
    by their own.
    """
    places = max(1, turns // SEAT_TURNS)
    sizes = rows.groupBy(F.col(source).alias("_member")).agg(F.count("*").alias("_size")).withColumn("_all", F.lit(0))
    members = number_rows(sizes, "_all", "_number").select(
        "_member",
        (F.col("_number") % places).cast("string").alias("_seat"),
        F.floor(F.col("_number") / places).alias("_at"),
        F.sqrt("_size").alias("_weight"),
        # Whole numbers split turns without gaps or clashes.
        F.ceil(16 * F.sqrt("_size")).alias("_part0"),
    )
    least = F.min(F.struct(F.col("_member").isNull().alias("null"), "_member"))
    seats = members.groupBy("_seat").agg(F.sum("_weight").alias("weight"), F.max("_at").alias("last"), least.alias("least")).collect()
    seats.sort(key=lambda seat: seat["least"])
    shares = dict(zip((seat["_seat"] for seat in seats), _whole_shares([seat["weight"] for seat in seats], turns)))

    levels = range(max((seat["last"] for seat in seats), default=0).bit_length())
    for level in levels:
        pair = Window.partitionBy("_seat", F.shiftright("_at", level + 1))
        members = members.withColumn(f"_part{level + 1}", F.sum("_part0").over(pair))
    blocks = _in_blocks(rows, source, block_rows)
    blocks = blocks.join(members, blocks[source].eqNullSafe(members["_member"]))
    for level in levels:
        own, both = f"_part{level}", f"_part{level + 1}"
        second = f"shiftright(_at, {level}) % 2 = 1"
        blocks = blocks.withColumn("_nth", F.expr(f"if({second}, _nth * {both}, (_nth + 1) * {both} - 1) div {own}"))
    return _take_turns(blocks, "_seat", shares).select(*rows.columns, "turn", "place")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The turn and place of every document in a mix of all sources: doc_id, source, turn, place."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_all(documents, "source")


def in_mixed_order(documents: DataFrame) -> DataFrame:
    """All of ``documents``, every column, sorted by their ``turn`` and ``place`` in the mix.

    These two columns are added; columns that already have their names are replaced.
    """
    documents = documents.drop("turn", "place")
    keys = documents.select("doc_id", "source")
    placed = mix_all(keys, "source")
    # Repeated rows stay together at the first of their places.
    first = placed.groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(
        F.min(F.struct("turn", "place")).alias("at")
    )
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source")
    same = rows["doc_id"].eqNullSafe(first["id"]) & rows["source"].eqNullSafe(first["of"])
    return rows.join(first, same).repartitionByRange("at").sortWithinPartitions("at").select("row.*", "at.*")
