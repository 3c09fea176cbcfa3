"""Column-expression helpers shared by the operators."""

from tidemark.functions.keys import all_not_null, any_null, key_match, rows_differ
from tidemark.functions.ordering import latest_struct
from tidemark.functions.timecols import lookback_cutoff, parse_instant, time_literal

__all__ = [
    "all_not_null",
    "any_null",
    "key_match",
    "latest_struct",
    "lookback_cutoff",
    "parse_instant",
    "rows_differ",
    "time_literal",
]
