"""Many loads in a row into a staging table that does not exist yet.

Upserting a window into staging rewrites the key ranges it touches, so a long
series of windows would write the table again for each of them.  Here each load
writes its own rows only, to a table beside staging that is bucketed by the
merge key.  A key's current row is the one of the last load that held it, and
as all loads share their buckets, neither finding it nor comparing a load with
the result of those before it shuffles any rows.  A load is compared only with
the earlier rows of its own keys, so the work per load does not sort or keep the
whole table.  Staging is created at the end.

The table beside staging outlives a stopped series: the next one goes on with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import all_not_null, comparable, quoted
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.merge import INSERTED, KEPT, UNCHANGED, UPDATED, require_same_schema, upsert, upsert_with_actions
from tidemark.sources.tables import TableStore
from tidemark.spec import TableSpec

_LOAD, _DIGEST, _OWN = "load_number", "row_digest", "__own"
_BUCKET_ROWS = 500_000


@dataclass
class GatheredLoads:
    """Loads of one staging table, each with one row per key, that are staged together by ``finish``.

    ``rows`` is about how many rows they have in all.
    """

    store: TableStore
    spec: TableSpec
    rows: int
    # Rows that the loads so far leave in staging; None until counted.
    _held: int | None = None

    @property
    def name(self) -> str:
        return f"{self.store.layout.staging_table(self.spec.stg_name)}_gathered"

    def _buckets(self) -> int:
        """A divisor of the shuffle's partitions, so that each of them writes to one bucket, or a multiple if those would be too large."""
        dealt, wanted = int(self.store.spark.conf.get("spark.sql.shuffle.partitions")), 1 + self.rows // _BUCKET_ROWS
        if wanted > dealt:
            return -(-wanted // dealt) * dealt
        return max(n for n in range(1, wanted + 1) if dealt % n == 0)

    def _current(self, rows: DataFrame) -> DataFrame:
        """Each key's row of the last load that held it; rows with a NULL key part never match and all stay."""
        own = rows.withColumn(_OWN, F.when(~all_not_null(self.spec.keys), F.col(_LOAD)))
        return latest_per_key(own, [*self.spec.keys, _OWN], _LOAD).drop(_OWN, _LOAD)

    def add(self, batch: DataFrame) -> dict:
        """Upsert a batch; returns what happened to the rows, told apart by a hash of their mapped columns."""
        keys = list(self.spec.keys)
        values = ", ".join(comparable(quoted(c), batch.schema[c].dataType) for c in self.spec.staging_columns)
        number, buckets = 0, None
        if self.store.exists(self.name):
            require_same_schema(self.store.read(self.name).drop(_LOAD, _DIGEST), batch)
            number = self.store.read(self.name).agg(F.coalesce(F.max(_LOAD) + 1, F.lit(0))).first()[0]
            buckets = self.store.bucket_spec(self.name)[0]
        self.store.append_bucketed(
            batch.withColumn(_DIGEST, F.expr(f"xxhash64({values})")).withColumn(_LOAD, F.lit(number).cast("long")),
            self.name, buckets or self._buckets(), keys, _LOAD,
        )
        rows = self.store.read(self.name).select(*[quoted(k) for k in keys], _DIGEST, _LOAD)
        earlier, new = rows.where(F.col(_LOAD) < number), rows.where(F.col(_LOAD) == number).drop(_LOAD)
        if number == 0:
            self._held = new.count()
            return {KEPT: 0, UPDATED: 0, UNCHANGED: 0, INSERTED: self._held}
        held = self._current(earlier).count() if self._held is None else self._held
        self._held = None
        merged = upsert_with_actions(self._current(self._met(earlier, new)), new.hint("merge"), keys, compare=[_DIGEST])
        counts = {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()}
        updated, unchanged, inserted = (counts.get(a, 0) for a in (UPDATED, UNCHANGED, INSERTED))
        self._held = held + inserted
        return {KEPT: held - updated - unchanged, UPDATED: updated, UNCHANGED: unchanged, INSERTED: inserted}

    def _met(self, earlier: DataFrame, new: DataFrame) -> DataFrame:
        """The earlier rows whose keys a new load has; only the new load's keys are held in memory, a bucket at a time."""
        keys = list(self.spec.keys)
        return earlier.join(new.select(*[quoted(k) for k in keys]).hint("shuffle_hash"), keys, "left_semi")

    def finish(self) -> None:
        """Create staging from the gathered loads.

        If another load has created it since, that one came last and its rows win.
        """
        from tidemark.plans.stage import create_staging

        if not self.store.exists(self.name):
            return
        gathered = self.store.read(self.name)
        current = self._current(gathered.drop(_DIGEST))
        staging = self.store.layout.staging_table(self.spec.stg_name)
        if self.store.exists(staging):
            ranges = self.store.key_ranges(staging)
            merged = upsert(current, self.store.read(staging), self.spec.keys)
            if ranges:
                touched = set(ranges.touched(gathered, ranges.key)) | self.store.staged_ranges(staging)
                self.store.replace_ranges(merged, staging, ranges, sorted(touched))
            else:
                self.store.replace_contents(merged, staging, self.store.location(staging))
        else:
            key = self.spec.keys[0]
            named = gathered.select(F.col(quoted(key)).alias(self.spec.source_name_of(key)))
            create_staging(self.store, staging, self.spec, current, named, gathered.count())
        self.store.forget(self.name)
