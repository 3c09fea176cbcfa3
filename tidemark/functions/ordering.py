"""Total order used to pick the latest row of a key.

Rows compare by the change column first, then by the remaining columns in
mapping order; NULL sorts lowest at every position.  Spark orders structs
field by field with NULL lowest, so ``max(struct(...))`` picks the latest
row and is an ordinary aggregate: it combines map-side before the shuffle
and never buffers a whole key group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence


def latest_struct(order_cols: Sequence[str], carry_cols: Sequence[str] = ()) -> str:
    """SQL text of a struct of the ordering columns, then columns that only ride along.

    ``carry_cols`` must be functionally dependent on the ordering columns
    (or constant within a group); they are appended so the winning struct
    carries the whole row.  Fields are named ``f0, f1, ...`` in that order.
    """
    from tidemark.functions.keys import quoted

    fields = list(dict.fromkeys([*order_cols, *carry_cols]))
    return "struct(" + ", ".join(f"{quoted(c)} AS f{i}" for i, c in enumerate(fields)) + ")"
