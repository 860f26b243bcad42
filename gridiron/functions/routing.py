"""How plays are keyed and partitioned on the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed partition of each lineup position: TE 0, QB 1, WR 2, RB 3.
POSITION_CODES = {"TE": 0, "QB": 1, "WR": 2, "RB": 3}
# The sender renames QB to QA in the routing key.
KEY_RENAMES = {"QB": "QA"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def routing_key(position: Column | str) -> Column:
    """Routing key text: the position, with QB sent as QA."""
    position = _col(position)
    expr = position
    for source, target in KEY_RENAMES.items():
        expr = F.when(position == F.lit(source), F.lit(target)).otherwise(expr)
    return expr


def routing_key_bytes(position: Column | str) -> Column:
    """Routing key as UTF-8 bytes, as sent on the feed."""
    return F.encode(routing_key(position), "UTF-8")


def position_code(position: Column | str) -> Column:
    """Partition code of a lineup position; null for any other position."""
    position = _col(position)
    expr = None
    for name, code in POSITION_CODES.items():
        expr = (F.when(position == F.lit(name), F.lit(code)) if expr is None
                else expr.when(position == F.lit(name), F.lit(code)))
    return expr.otherwise(F.lit(None).cast("int"))
