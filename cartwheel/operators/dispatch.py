"""Choosing a courier for each packed order while loads keep changing.

Every choice takes the courier with the fewest open deliveries at that moment, so
it depends on all choices and on every delivery that opened or closed before it.
The moves are therefore swept in order, once, by a task that holds a number per
courier and sees a bounded window of moves at a time; the loads at the end of a
window start the next one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A change of load. ``courier`` gains ``delta`` open deliveries, or whoever was chosen at the seq
#: ``chosen_at`` does. A row whose ``chosen_at`` is its own seq and whose step is 1 asks for a choice.
MOVE_DDL = "seq bigint, step int, delta bigint, courier string, chosen_at bigint"
_CHOICE_STEP = 1
_START = -1


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choices (seq, courier) for moves in order, then the loads at the end (seq is null).

    The rows of seq -1 come first and give each courier's load and place among equals.
    """
    load: dict[str, int] = {}
    place: dict[str, int] = {}
    least: list[tuple[int, int, str]] = []
    chosen: dict[int, str] = {}

    def move(courier: str | None, delta: int) -> None:
        if courier in load:
            load[courier] += delta
            heapq.heappush(least, (load[courier], place[courier], courier))

    names = ["seq", "courier", "delta", "place"]
    for batch in batches:
        found = []
        columns = (batch.column(c).to_pylist() for c in ("seq", "step", "delta", "courier", "chosen_at", "place"))
        for seq, step, delta, courier, chosen_at, own in zip(*columns, strict=True):
            if seq == _START:
                load[courier], place[courier] = 0, own
                move(courier, delta)
            elif step == _CHOICE_STEP:
                while least[0][0] != load[least[0][2]]:  # an entry of before this courier's last move
                    heapq.heappop(least)
                chosen[seq] = least[0][2]
                found.append((seq, chosen[seq]))
                move(chosen[seq], 1)
            else:
                move(chosen.get(chosen_at, courier), delta)
        nothing = pa.nulls(len(found), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.int64()), pa.array([c for _, c in found], pa.string()), nothing, nothing], names=names)
    ends = [pa.nulls(len(load), pa.int64()), pa.array(list(load), pa.string()), pa.array(list(load.values()), pa.int64()), pa.array(list(place.values()), pa.int64())]
    yield pa.RecordBatch.from_arrays(ends, names=names)


def choose_couriers(moves: DataFrame, loads: DataFrame, window: int = 2_000_000) -> DataFrame:
    """(seq, courier) for every choice that ``moves`` (see ``MOVE_DDL``) ask for.

    ``loads`` has courier_id, _c_created and _load of the couriers to choose from, at
    least one; of two with equal loads the one created first is taken. A task sweeps
    about ``window`` moves.
    """
    moves = moves.checkpoint()
    parts = -(-moves.count() // window)
    cuts = moves.approxQuantile("seq", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    start = loads.select(
        F.lit(_START).cast("bigint").alias("seq"), F.lit(0).alias("step"), F.col("_load").cast("bigint").alias("delta"), F.col("courier_id").alias("courier"),
        F.lit(None).cast("bigint").alias("chosen_at"),
        F.struct(F.col("_c_created").isNull().alias("late"), F.col("_c_created").alias("at"), F.col("courier_id").alias("id")).alias("_order"),
    )
    # Couriers are few beside orders: their places among equals come from one ordered list.
    places = start.agg(F.posexplode(F.sort_array(F.collect_list("_order"))).alias("place", "o")).select(F.col("o.id").alias("courier"), F.col("place").cast("bigint").alias("place"))
    state = start.drop("_order").join(places, "courier").select("seq", "step", "delta", "courier", "chosen_at", "place")
    choices = None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = moves
        if low is not None:
            part = part.where(F.col("seq") > low)
        if high is not None:
            part = part.where(F.col("seq") <= high)
        if choices is not None:  # choices of earlier windows are known couriers by now
            known = choices.select(F.col("seq").alias("chosen_at"), F.col("courier").alias("_known"))
            part = part.join(known, "chosen_at", "left").withColumn("courier", F.coalesce("_known", "courier")).drop("_known")
        rows = state.unionByName(part.withColumn("place", F.lit(None).cast("bigint")), allowMissingColumns=True)
        rows = rows.select("seq", "step", "delta", "courier", "chosen_at", "place").repartition(1).sortWithinPartitions("seq", "step")
        found = rows.mapInArrow(_sweep, "seq bigint, courier string, delta bigint, place bigint").checkpoint()
        own = found.where("seq IS NOT NULL").select("seq", "courier")
        choices = own if choices is None else choices.unionByName(own)
        state = found.where("seq IS NULL").select(
            F.lit(_START).cast("bigint").alias("seq"), F.lit(0).alias("step"), "delta", "courier", F.lit(None).cast("bigint").alias("chosen_at"), "place"
        )
    return choices
