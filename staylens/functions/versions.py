"""Picking one version of a record among rows from several scrapes.

Raw files repeat rows and a city scraped twice holds two rows for many keys. These
helpers reduce such rows to one per key with aggregates only; neither collects a
group's rows into memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONSISTENT = "_single_version"


_ROWS = "_qualifying_rows"
_VERSION = "_version"


def colocated(df: DataFrame, columns: Sequence[str], small: bool = False) -> DataFrame:
    """Rows dealt by ``columns`` into ``spark.sql.shuffle.partitions`` partitions.

    Sorted files compress so well that Spark, which merges partitions by their compressed size,
    would give a task far more rows than its memory holds. It may do so with ``small`` tables.
    """
    if small:
        return df.repartition(*columns)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def latest_facts(df: DataFrame, keys: Sequence[str], order: str,
                 facts: Mapping[str, Column],
                 colocate: Sequence[str] | None = None,
                 rekey: Mapping[str, Column] | None = None,
                 where: Column | None = None, small: bool = False) -> DataFrame:
    """Aggregate ``facts`` over the rows of each key's greatest ``order`` value only.

    First each fact is aggregated per key and ``order`` value. Then, per key, the value
    belonging to the greatest ``order`` is taken with ``max_by``. Rows whose ``order`` is
    null never win.

    With ``colocate`` (a prefix of ``keys``) the rows are hash-partitioned by those columns
    first, so that both steps and later ones keyed by the same columns need no other shuffle.
    Rows that lie together in a file then stay together and compress well. Both steps run over
    sorted rows, so memory stays small however many rows a task gets. Without ``colocate``,
    copies collapse before they are shuffled. ``small`` tables are put into fewer partitions.
    ``rekey`` rewrites key columns beforehand (for instance a numeric id into its text form).

    ``where`` marks the rows that count (for instance rows passing validation);
    ``facts`` must then be conditioned on it too. Groups without such rows are
    dropped after the first step. Marking rows instead of filtering them lets the
    parsed values be computed once: a filter above a projection would be pushed
    below it and evaluate every parse twice. Output: ``keys`` plus one column per fact.
    """
    aggs = [c.alias(n) for n, c in facts.items()]
    if where is not None:
        aggs.append(F.count_if(where).alias(_ROWS))
    if rekey:
        df = df.withColumns(dict(rekey))
    version = F.col(order)
    if colocate:
        df = colocated(df, colocate, small)
        # Spark aggregates structs over sorted rows, which it can spill, not in a hash table.
        aggs.append(F.max(F.struct(order)).alias(_VERSION))
        version = F.when(version.isNotNull(), F.col(_VERSION))
    per_version = df.groupBy(*keys, order).agg(*aggs)
    if where is not None:
        per_version = per_version.filter(F.col(_ROWS) > 0)
    return per_version.groupBy(*keys).agg(*[F.max_by(F.col(n), version).alias(n) for n in facts])


def _consistency_aggs(payload: Sequence[str], where: Column | None = None) -> dict[str, Column]:
    """Aggregates that are true exactly when every (qualifying) row of a group has the same payload."""
    def only(c: str) -> Column:
        return F.col(c) if where is None else F.when(where, F.col(c))

    rows = F.count(F.lit(1)) if where is None else F.count_if(where)
    checks = [
        F.min(only(c)).eqNullSafe(F.max(only(c)))
        & ((F.count(only(c)) == rows) | (F.count(only(c)) == 0))
        for c in payload
    ]
    same = checks[0]
    for check in checks[1:]:
        same = same & check
    facts = {_CONSISTENT: same}
    facts.update({c: F.max(only(c)) for c in payload})
    return facts


def single_version(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                   order: str | None = None,
                   colocate: Sequence[str] | None = None,
                   rekey: Mapping[str, Column] | None = None,
                   where: Column | None = None, also: Sequence[str] = (),
                   mark: str | None = None, small: bool = False) -> DataFrame:
    """One row per key: exact repeats count once, and a key whose rows differ is left out.

    With ``order`` (for instance the scrape date) only the rows of the key's greatest
    ``order`` value count; differing rows there leave the key out even when an older
    scrape held a single version. ``colocate``, ``rekey``, ``small`` and ``where`` (rows
    that count) are passed to :func:`latest_facts`. Output: ``keys`` plus ``payload``, then the
    columns ``also``, which come along without making rows differ. ``mark`` names a column that
    tells keys with a single version from the others, which then stay too.
    """
    facts = _consistency_aggs(payload, where)
    facts.update({c: F.max(c if where is None else F.when(where, F.col(c))) for c in also})
    if order is None:
        if where is not None:
            facts[_ROWS] = F.count_if(where)
        if colocate:
            df = colocated(df, colocate, small)
            # As in latest_facts: structs are aggregated over sorted rows, which Spark can spill.
            # Every group has this one, so the check is still that of the payload.
            facts[_CONSISTENT] &= F.max(F.struct(keys[-1])).isNotNull()
        picked = df.groupBy(*keys).agg(*[c.alias(n) for n, c in facts.items()])
        if where is not None:
            picked = picked.filter(F.col(_ROWS) > 0)
        if rekey:
            picked = picked.withColumns(dict(rekey))
    else:
        picked = latest_facts(df, keys, order, facts, colocate, rekey, where, small)
    if mark:
        single = F.coalesce(F.col(_CONSISTENT), F.lit(False)).alias(mark)
        return picked.select(*keys, *payload, *also, single)
    return picked.filter(F.col(_CONSISTENT)).select(*keys, *payload, *also)
