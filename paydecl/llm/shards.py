"""Sharding by histogram sort.

Every document gets a place on a line of 63-bit keys: first a hash of its text, so that
equal texts are neighbours, then a hash of its id. The boundaries between shards are found by
counting: each round sums the exact bytes between evenly spaced probes across all partitions,
and the next one probes only the gap that holds a target, until the bytes below a boundary
meet it within the tolerance. Then the documents move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paydecl.llm.common import saved, sized

KEY_BITS = 63
ID_BITS = 23  # the lowest bits of a key
STEP_BITS = 10


def sort_key(key: str, text: str) -> Column:
    own = F.xxhash64(F.lit(1), F.col(key)).bitwiseAND((1 << ID_BITS) - 1)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), ID_BITS + 1), ID_BITS).bitwiseOR(own)


def shard_of(splitters: list[int]) -> Column:
    return sum((F.when(F.col("_key") >= splitter, 1).otherwise(0) for splitter in splitters), F.lit(0))


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut rows of (_key, size) into `shards` ranges of nearly equal size.

    Each boundary misses its target by at most `tolerance` of a shard, unless a single key
    is larger. A group of equal texts is cut only where no boundary beside it is near enough.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    splitters = {}
    gaps = {k: (0, KEY_BITS, 0) for k in range(1, shards)}  # of each target: first key, bits of its width, bytes before it
    while gaps:
        places = sorted({(start, bits) for start, bits, _ in gaps.values()})
        start = F.coalesce(*(F.when((F.col("_key") >= low) & (F.shiftrightunsigned(F.col("_key") - low, bits) == 0), low) for low, bits in places))
        width = dict(places)
        bits = F.create_map(*(F.lit(x) for low, wide in places for x in (low, max(0, wide - STEP_BITS))))
        probe = F.expr("cast(_start + shiftleft(shiftrightunsigned(_key - _start, _bits), _bits) as long)")
        counted = sizes.withColumn("_start", start).where("_start is not null").withColumn("_bits", bits[F.col("_start")]).groupBy("_start", probe.alias("probe")).agg(F.sum("size").alias("size"))
        cells: dict[int, list[tuple[int, int]]] = {}
        for row in counted.collect():  # at most 1024 probes for each boundary
            cells.setdefault(row["_start"], []).append((row["probe"], row["size"]))
        for k, (low, wide, below) in list(gaps.items()):
            target, step = total * k / shards, 1 << max(0, wide - STEP_BITS)
            for probe_at, size in sorted(cells.get(low, [])):
                if below + size >= target:
                    break
                below += size
            else:
                probe_at, size = low, 0
            before, after = target - below, below + size - target
            if min(before, after) <= tolerance * total / shards or step == 1:
                splitters[k] = probe_at if before <= after else probe_at + step
                del gaps[k]
            else:
                gaps[k] = (probe_at, max(0, width[low] - STEP_BITS), below)
    return [splitters[k] for k in sorted(splitters)]


def shard(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text", tolerance: float = 0.01, cell_rows: int = 4096) -> DataFrame:
    """All rows with the columns size, shard and slot, moved to where they belong.

    `size` is the UTF-8 bytes of the text plus 1 (a null text has none). Shards have nearly
    equal sizes. Slots number the rows of a shard from 0 without gaps; they are given in cells
    of about `cell_rows` rows, so no task needs a whole shard. Null ids count as one id, and
    rows with equal id and text stay together. Columns named size, shard or slot are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    keyed = docs.select(F.struct("*").alias("document"), size.alias("size"), sort_key(key, text).alias("_key"))
    sizes = saved(keyed.select("_key", "size"))
    splitters = find_splitters(sizes, shards, tolerance)
    per_shard = -(-sizes.count() // (shards * cell_rows)) or 1

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", shard_of(splitters)).withColumn("_cell", F.pmod(F.xxhash64("_key"), F.lit(per_shard)))

    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(placed(sizes).groupBy("shard", "_cell").count().withColumn("_offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    inside = Window.partitionBy("shard", "_cell").orderBy("_key", f"document.{key}")
    return (
        placed(keyed).withColumn("_row", F.row_number().over(inside))
        .join(sized(offsets, 1_000_000), ["shard", "_cell"])
        .withColumn("slot", F.col("_offset") + F.col("_row") - 1)
        .select(*(f"document.`{name}`" for name in docs.columns if name not in ("size", "shard", "slot")), "size", "shard", "slot")
    )
