"""Mix sources to target weights under a token budget.

Weights form a tree of domains, languages and sources.  The budget flows down
by weight; what a source cannot supply goes to the other sources of its
language, then to the domain's other languages, and last to other domains.
Each source then reads its documents epoch after epoch, in an order drawn
anew from the seed, and keeps the prefix that its share of tokens pays for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ["domain", "lang", "source"]
_BUCKETS = 1024


def share_out(amount: float, weights: Mapping[str, float], room: Mapping[str, float]) -> dict[str, float]:
    """Split an amount by weight; what exceeds a child's room goes to its siblings."""
    given = dict.fromkeys(weights, 0.0)
    open_ = {k for k, w in weights.items() if w > 0 and room[k] > 0}
    while open_ and amount > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if amount * weights[k] / total >= room[k]}
        if not full:
            return given | {k: amount * weights[k] / total for k in open_}
        for k in full:
            given[k] = float(room[k])
        amount -= sum(room[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(supply: Mapping[tuple, float], weights: Mapping, budget: float) -> dict[tuple, float]:
    """Tokens for each leaf (domain, language, source) from its supply and the weight tree.

    A tree node is a number or a pair of a number and its children's nodes;
    ``"*"`` gives the node of children without one, and without it they get
    nothing.  An unlisted level counts its children equally.
    """

    def split(leaves: dict[tuple, float], nodes: Mapping, amount: float, depth: int) -> dict[tuple, float]:
        groups: dict[str, dict[tuple, float]] = {}
        for leaf, tokens in leaves.items():
            groups.setdefault(leaf[depth], {})[leaf] = tokens
        own = {k: nodes.get(k, nodes.get("*", 0.0)) for k in groups}
        weight = {k: float(n[0] if isinstance(n, tuple) else n) for k, n in own.items()}
        parts = share_out(amount, weight, {k: sum(g.values()) for k, g in groups.items()})
        if depth == len(LEVELS) - 1:
            return {next(iter(groups[k])): part for k, part in parts.items()}
        found: dict[tuple, float] = {}
        for k, part in parts.items():
            found |= split(groups[k], own[k][1] if isinstance(own[k], tuple) else {"*": 1.0}, part, depth + 1)
        return found

    return split(dict(supply), weights, budget, 0) if supply else {}


def mix_sources(documents: DataFrame, weights: Mapping, budget_share: float, seed: int = 0, most_epochs: int = 1) -> DataFrame:
    """The chosen documents, with ``epoch`` and ``taken_tokens`` added.

    ``documents`` has ``tokens`` and the columns of the tree; nulls there
    count as ``"unknown"``.  The budget is a share of all tokens.  A document
    appears once per epoch that takes it, and ``taken_tokens`` is less than
    ``tokens`` only for the last one a source can pay for.  Documents without
    tokens cost nothing and stay where their place in the order is reached.
    Only the totals per leaf come to the driver: one row per source.
    """
    leaf = [F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(f"_{c}") for c in LEVELS]
    names = [f"_{c}" for c in LEVELS]
    rows = documents.select("*", *leaf, F.greatest(F.coalesce(F.col("tokens"), F.lit(0)), F.lit(0)).cast("long").alias("_tokens"))
    totals = {tuple(r[:3]): int(r[3]) for r in rows.groupBy(*names).agg(F.sum("_tokens")).collect()}
    budgets = leaf_budgets({k: n * most_epochs for k, n in totals.items()}, weights, budget_share * sum(totals.values()))
    plan = [(*k, int(budgets[k] // n) if n else 1, int(round(budgets[k] % n)) if n else 0) for k, n in totals.items()]
    plan = documents.sparkSession.createDataFrame(plan or [("", "", "", 0, 0)], ", ".join(f"{c} string" for c in names) + ", _whole long, _rest long")

    epochs = rows.join(F.broadcast(plan), names).withColumn("epoch", F.explode(F.sequence(F.lit(1), (F.col("_whole") + (F.col("_rest") > 0).cast("int")).cast("int"))))
    epochs = epochs.where(F.col("epoch") <= F.col("_whole") + (F.col("_rest") > 0).cast("int"))
    whole = epochs.where("epoch <= _whole").withColumn("taken_tokens", F.col("_tokens"))

    # The last, partial epoch: order by buckets of the draw first, so that no source is ordered in one task.
    partial = epochs.where("epoch > _whole").withColumn("_draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")).withColumn("_bucket", F.pmod("_draw", F.lit(_BUCKETS)))
    held = partial.groupBy(*names, "_bucket").agg(F.sum("_tokens").alias("_held"))
    before = held.select(*names, "_bucket", (F.sum("_held").over(Window.partitionBy(*names).orderBy("_bucket")) - F.col("_held")).alias("_before"))
    running = F.sum("_tokens").over(Window.partitionBy(*names, "_bucket").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = partial.join(before, [*names, "_bucket"]).where("_before < _rest").withColumn("_start", F.col("_before") + running - F.col("_tokens"))
    taken = placed.where("_start < _rest").withColumn("taken_tokens", F.least(F.col("_tokens"), F.col("_rest") - F.col("_start")))
    columns = [c for c in documents.columns if c not in ("epoch", "taken_tokens")] + ["epoch", "taken_tokens"]
    return whole.select(*columns).unionByName(taken.select(*columns))
