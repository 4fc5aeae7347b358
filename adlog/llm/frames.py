"""Small DataFrame helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from adlog.llm.text import slices
from adlog.sources.workspace import WorkTables

NO_ID = -(2**63)
FILTER_BITS = 2**26


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back."""
    return WorkTables(df.sparkSession, purpose).store(df)


def id_or_sentinel(name: str = "doc_id") -> Column:
    """An id as a long that is never null: a missing id sorts before all others."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def replaced(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with these columns last, in place of any that it had under the same names."""
    gone = {x.lower() for x in columns}
    kept = [F.col(f"`{x}`") for x in df.columns if x.lower() not in gone]
    return df.select(*kept, *(value.alias(name) for name, value in columns.items()))


def fold(folds: int, name: str = "doc_id") -> Column:
    """A row's fold, from a checksum of its id written as text; null for a null id."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % folds


def spread_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, picked by a hash of their ids, so the same ones on every run."""
    return rows.orderBy(F.xxhash64(id_or_sentinel()), "doc_id").limit(limit)


def with_text_columns(docs: DataFrame, made_from: Callable[[pa.Array], list[pa.Array]], columns: dict[str, str | DataType]) -> DataFrame:
    """``docs`` with ``columns`` (name and type), which ``made_from`` computes from a slice of texts.

    They come last, in place of columns of the same names; whatever else ``docs`` has is passed on.
    """
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{x}`") for x in docs.columns if x != "text"))
    rows = docs.select("text", others.alias("others"))
    schema = StructType(list(rows.schema))
    for i, kind in enumerate(columns.values()):
        schema = schema.add(f"made_{i}", kind)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, *made_from(batch.column("text"))], schema.names)

    taken = {x.lower() for x in columns}
    kept = [F.col("text") if x == "text" else F.col(f"others.`{x}`").alias(x) for x in docs.columns if x.lower() not in taken]
    return rows.mapInArrow(of, schema).select(*kept, *(F.col(f"made_{i}").alias(x) for i, x in enumerate(columns)))


def code_filter(codes: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits, whatever the number of rows, with a bit for each 64-bit ``code``.

    Tasks drop with it what surely has no partner. The fuller it is, the less it drops.
    """
    place = F.pmod("code", F.lit(FILTER_BITS)) + 1
    parts = codes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((FILTER_BITS // 2**15, 2**12), np.uint8)
    for bucket, bits in parts.collect():
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def may_have(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False for codes that are surely not among those of the filter."""
    place = codes.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
