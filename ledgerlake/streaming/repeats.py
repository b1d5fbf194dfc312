"""Messages sent again shortly after the same message, let through only once.

The stream keeps, per message text, when it last let that text through, and forgets it
once the time limit has passed. The memory lies in the stream's checkpoint, so a repeat
is also noticed across a restart. It is spread over a fixed number of slots by the
text's digest; a slot holds no more than the texts of the last minutes.

Time is the messages' own arrival time. A message that reaches the stream after later
ones is never lost: it is judged by what was let through before it, as far as that is
remembered (``late`` minutes back), and let through if nothing was.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from .events import decode_purchase_events

SLOTS = 4096
LIMIT_MINUTES, LATE_MINUTES = 10, 60
_POSITION = ["timestamp", "partition", "offset"]
_STATE = "digests array<string>, times array<long>, latest long"


def let_through(passed: dict[str, list[int]], messages: Iterable[tuple[str, int]], limit: int) -> Iterator[bool]:
    """Whether each ``(digest, time)``, in time order, goes through; notes those that
    do in ``passed``, the sorted times at which each digest went through so far."""
    for digest, time in messages:
        times = passed.setdefault(digest, [])
        before = bisect_right(times, time)
        fresh = not before or time - times[before - 1] > limit
        if fresh:
            times.insert(before, time)
        yield fresh


def without_repeats(messages: DataFrame, limit_minutes: int = LIMIT_MINUTES,
                    late_minutes: int = LATE_MINUTES) -> DataFrame:
    """The messages of a stream, less those equal byte for byte to one that was let
    through at most ``limit_minutes`` before. Null values are never repeats.

    A slot's messages of one micro-batch are held in memory, so the source's limit per
    trigger bounds what a message repeated endlessly costs."""
    limit, kept = limit_minutes * 60_000_000, (limit_minutes + late_minutes) * 60_000_000
    digest = F.coalesce(F.sha2("value", 256), F.concat_ws("/", "topic", "partition", "offset"))
    keyed = messages.select("value", *_POSITION, digest.alias("digest")).withColumn(
        "slot", F.pmod(F.xxhash64("digest"), F.lit(SLOTS)))

    def run(_, batches, state):
        digests, times, latest = state.get if state.exists else ([], [], 0)
        passed: dict[str, list[int]] = {}
        for name, time in zip(digests, times):
            passed.setdefault(name, []).append(time)
        rows = pd.concat(list(batches)).sort_values(_POSITION)
        micros = rows["timestamp"].astype("datetime64[us]").astype("int64")
        yield rows[list(let_through(passed, zip(rows["digest"], micros), limit))][["value"]]
        latest = max(latest, int(micros.max()))
        remembered = [(name, time) for name, seen in passed.items() for time in seen if time >= latest - kept]
        state.update(([name for name, _ in remembered], [time for _, time in remembered], latest))

    return keyed.groupBy("slot").applyInPandasWithState(
        run, "value binary", _STATE, "append", GroupStateTimeout.NoTimeout)


def purchase_stream_without_repeats(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False):
    """Append the decoded invoice fields of every message let through to ``path``.
    Returns the running query."""
    writer = (decode_purchase_events(without_repeats(messages)).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start(path)
