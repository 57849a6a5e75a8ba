"""Sources and sinks: the Parquet tables of a dataset folder and JSON exports."""
from creditlens.sources.tables import (
    read_asset_reserves,
    read_export_lines,
    read_score_bands,
    read_scorecards,
    read_table,
    read_wallet_transactions,
    write_score_table,
)

__all__ = [
    "read_asset_reserves",
    "read_export_lines",
    "read_score_bands",
    "read_scorecards",
    "read_table",
    "read_wallet_transactions",
    "write_score_table",
]
