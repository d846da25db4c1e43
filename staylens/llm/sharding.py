"""Shards by consistent hashing with bounded loads, in DataFrame operations alone.

Every shard owns many points of a ring. A document belongs to the first point clockwise of its
own place. No shard takes more than its share: where a shard is full, the documents go on to the
next shard clockwise. Shards therefore differ by one document at most, and most documents stay
where plain consistent hashing puts them.

The ring has a fixed number of places, so sharing them out needs one count per place, however
many documents there are. Each document's position within its place then decides its shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 4096


def ring_order(shards: int, points: int = 64, places: int = PLACES) -> list[list[int]]:
    """For every place of the ring, the shards in the order in which they follow clockwise."""
    owners: dict[int, list[tuple[bytes, int]]] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()
            owners.setdefault(int.from_bytes(digest, "big") % places, []).append((digest, shard))
    order, following = [], list(range(shards))
    for place in reversed(range(2 * places)):  # twice round, so that the end sees the start
        for _, shard in sorted(owners.get(place % places, []), reverse=True):
            following = [shard] + [s for s in following if s != shard]
        if place < places:
            order.append(following)
    return order[::-1]


def share_out(counts: DataFrame, shards: int, points: int = 64) -> DataFrame:
    """Split each place's documents among shards that still have room.

    ``counts`` holds ``place`` and ``n``. Returns ``place`` and ``cuts``: documents ``first`` to
    ``last`` (exclusive) of the place go to ``shard``, from its position ``slot`` on. ``ring_shard``
    is the first shard on the ring, full or not.
    """
    order = " ".join("".join(f"{s:03d}" for s in row) for row in ring_order(shards, points))
    following = F.element_at(F.split(F.lit(order), " "), F.col("place") + 1)
    ordered = counts.select("place", "n", F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.substr(following, 3 * i + 1, F.lit(3)).cast("int")).alias("shards"))
    ring = ordered.agg(F.sort_array(F.collect_list(F.struct("place", "n", "shards"))).alias("ring"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    cut = "struct<place:int,ring_shard:int,first:bigint,last:bigint,shard:int,slot:bigint>"
    room = f"(total div {shards} + if(s < total % {shards}, 1, 0) - a.used[s])"
    taken = f"least(p.n - a.done, {room})"
    return ring.selectExpr(f"""explode(aggregate(ring,
        named_struct('used', array_repeat(0L, {shards}), 'cuts', cast(array() as array<{cut}>)),
        (state, p) -> aggregate(p.shards,
            named_struct('used', state.used, 'cuts', state.cuts, 'done', 0L),
            (a, s) -> if({taken} <= 0, a, named_struct(
                'used', transform(a.used, (u, i) -> if(i = s, u + {taken}, u)),
                'cuts', concat(a.cuts, cast(array(named_struct(
                    'place', p.place, 'ring_shard', p.shards[0], 'first', a.done, 'last', a.done + {taken},
                    'shard', s, 'slot', a.used[s])) as array<{cut}>)),
                'done', a.done + {taken})),
            a -> named_struct('used', a.used, 'cuts', a.cuts)),
        state -> state.cuts)) as cut""").groupBy("cut.place").agg(
            F.collect_list("cut").alias("cuts"))


def shard_documents(docs: DataFrame, shards: int = 8, points: int = 64) -> DataFrame:
    """Deal all documents out to ``shards`` whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` (gapless from 0 in each shard) and ``ring_shard`` (where plain consistent hashing
    would put it). A null text counts as empty. Rows with equal or null ids share a place and are
    spread over neighbouring shards once one is full. An empty table gives no rows; columns other
    than ``doc_id`` and ``text`` are left out.
    """
    point = F.xxhash64("doc_id")
    place = F.pmod(point, F.lit(PLACES)).cast("int")
    text = F.coalesce("text", F.lit(""))
    cuts = share_out(docs.select(place.alias("place")).groupBy("place")
                     .agg(F.count(F.lit(1)).alias("n")), shards, points)
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), point.alias("point"),
                       place.alias("place"))
    in_place = Window.partitionBy("place").orderBy("point", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("position", F.row_number().over(in_place) - 1)
    cut = F.filter("cuts", lambda c: (c["first"] <= F.col("position"))
                   & (F.col("position") < c["last"]))[0]
    return (ranked.join(F.broadcast(cuts), "place")  # at most PLACES rows
            .withColumn("cut", cut)
            .select("doc_id", "size", "text_crc32", F.col("cut.shard").alias("shard"),
                    (F.col("cut.slot") + F.col("position") - F.col("cut.first")).alias("slot"),
                    F.col("cuts")[0]["ring_shard"].alias("ring_shard")))
