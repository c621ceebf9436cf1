"""Column-level building blocks shared by the operators."""

from tripseq.functions.columns import (
    ACTION_TYPES,
    MAX_EPOCH_SECONDS,
    is_valid_action,
    newest_first,
)
from tripseq.functions.slots import slot_columns
from tripseq.functions.stats import gap_stats, summary_stats

__all__ = [
    "ACTION_TYPES",
    "MAX_EPOCH_SECONDS",
    "is_valid_action",
    "newest_first",
    "slot_columns",
    "summary_stats",
]
