"""Column roles of the action log and the validity rule for actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action codes of the app log: 1 open, 2-4 browse, 5-7 product pages, 8-9 order steps.
ACTION_TYPES = tuple(range(1, 10))
# Times above this are not epoch seconds (for example millisecond stamps).
MAX_EPOCH_SECONDS = 10**10

USER = "userid"
TIME = "actionTime"
TYPE = "actionType"


def is_valid_action(type_col: str = TYPE, time_col: str = TIME,
                    types=ACTION_TYPES, max_time: int = MAX_EPOCH_SECONDS) -> Column:
    """True for an action with a known type code and a plausible epoch-seconds time.

    NULL inputs give false, never NULL, so the flag can be used as a sort key.
    """
    t = F.col(time_col)
    k = F.col(type_col)
    return F.coalesce(
        k.isin(*types) & t.isNotNull() & (t >= 0) & (t <= max_time), F.lit(False)
    )


def newest_first(time_col: str = TIME, type_col: str = TYPE) -> list[Column]:
    """Sort keys of the newest-first order: higher time first, then higher type code."""
    return [F.col(time_col).desc(), F.col(type_col).desc()]
