"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionary tables up to this many rows are shipped to every task as a broadcast
# hash join. Larger ones fall back to a shuffled join, which scales with the data.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only when its row count is within `limit`.

    The count is taken once, on the (small) dictionary, so the decision rests on a
    measured size and never on a guess; above the limit the frame is returned
    unchanged and Spark plans a sort-merge or shuffled hash join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df
