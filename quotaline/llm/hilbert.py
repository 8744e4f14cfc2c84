"""Shards cut from a Hilbert curve through several metadata dimensions.

Each dimension is quantised into cells of about equal weight. The Hilbert curve
visits neighbouring cells one after the other, so a run along the curve spans a
small range in every dimension at once, and a reader that filters on any of them
can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotaline.llm.staging import staged

BITS = 4  # 16 cells in each dimension
PREFIX = 6  # leading bytes that order a text dimension


def curve_index(cell: tuple[int, ...], bits: int) -> int:
    """The position of a cell on the Hilbert curve.

    Going from the coarsest bit to the finest, each step undoes the reflection
    or exchange of axes that the curve makes inside the part entered before.
    The remaining bits are then the Gray code of the position.
    """
    axes = list(cell)
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            if axes[i] >> bit & 1:
                axes[0] ^= below
            else:
                swap = (axes[0] ^ axes[i]) & below
                axes[0] ^= swap
                axes[i] ^= swap
    index, parity = 0, 0
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> bit & 1
            index = index << 1 | parity
    return index


@cache
def curve_table(dimensions: int, bits: int) -> str:
    """The position of every cell, comma-separated, cells in row-major order."""
    return ",".join(str(curve_index(cell, bits)) for cell in product(range(1 << bits), repeat=dimensions))


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that orders a column's values; texts by their leading bytes, nulls first."""
    if isinstance(df.schema[name].dataType, StringType):
        lead = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, PREFIX)), 2 * PREFIX, "0")
        return F.coalesce(F.conv(lead, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def hilbert_position(df: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The curve position of each row of ``df``; reads only the dimensions to find the cell borders."""
    if len(dimensions) * bits > 16:
        raise ValueError("dimensions x bits must be at most 16")
    numbers = [_as_number(df, name) for name in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    borders = df.select(*(F.percentile_approx(x, steps, 1000).alias(f"d{i}") for i, x in enumerate(numbers))).first()
    cell = F.lit(0)
    for number, cuts in zip(numbers, borders):
        above = sum(((number > F.lit(cut)).cast("int") for cut in sorted(set(cuts or []))), F.lit(0))
        cell = cell * (1 << bits) + above
    table = F.split(F.lit(curve_table(len(dimensions), bits)), ",").cast("array<int>")
    return F.get(table, cell)


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 8,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut ``docs`` into ``shards`` runs along the curve whose row counts differ by at most one.

    Returns one row per document: id, ``size`` (bytes of the text plus one),
    ``text_crc32``, ``curve`` (position on the curve), ``shard`` and ``slot`` (place in the shard, from
    0). Within a cell, equal texts stand together. Null texts count as empty,
    null dimensions sort first, repeated rows each get a slot, and an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), hilbert_position(docs, dimensions).alias("curve"))
    # Sorted files keep their order, so a row's number is its file's start plus its place there.
    ordered = staged(rows.repartitionByRange("curve", "text_crc32", "id")
                     .sortWithinPartitions("curve", "text_crc32", "id")
                     .withColumn("place", F.monotonically_increasing_id()), "curve")
    place = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    part = F.shiftright("place", 33)
    parts = sorted((r.part, r.n) for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    total, starts = 0, {}
    for number, n in parts:
        starts[number], total = total, total + n
    if not total:
        starts = {0: 0}
    start = F.get(F.split(F.lit(",".join(str(starts.get(i, 0)) for i in range(max(starts) + 1))), ",")
                  .cast("array<long>"), part.cast("int"))
    rank = start + place
    shard = F.floor(rank * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards).cast("long")
    return (ordered.select("*", rank.alias("rank"), shard.alias("shard"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard",
                    (F.col("rank") - first).alias("slot")))


def write_clustered(df: DataFrame, path: str, dimensions: list[str], files: int) -> None:
    """Write whole rows as about ``files`` Parquet files, each one run of the curve."""
    (df.withColumn("_curve", hilbert_position(df, dimensions))
     .repartitionByRange(files, "_curve", *dimensions).sortWithinPartitions("_curve", *dimensions)
     .drop("_curve").write.parquet(path))
