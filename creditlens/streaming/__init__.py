"""The transaction log read as a stream: feature table, scores and daily totals kept current."""

from creditlens.streaming.jobs import (
    daily_action_totals_stream,
    read_log_stream,
    streaming_scores,
    wallet_features_stream,
)

__all__ = [
    "daily_action_totals_stream",
    "read_log_stream",
    "streaming_scores",
    "wallet_features_stream",
]
