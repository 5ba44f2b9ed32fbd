"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwise.session import checkpoint_root, shared_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Sets of keys that are broadcast to spare a shuffle become bit filters: this
# many bits for every key, in blocks of 4 KB, and at most 256 MB in all.
FILTER_BITS = 16
_BLOCK = 1 << 15
_MOST_BLOCKS = 1 << 16
# Tables with more rows than this are joined by a shuffle.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def save_table(df: DataFrame) -> DataFrame:
    """Like :func:`save`, but compressed by columns: for wide rows that are read more than once."""
    path = shared_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(saved: DataFrame) -> DataFrame:
    """A saved table of narrow rows, marked for broadcast if it has few of them."""
    return F.broadcast(saved) if saved.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else saved


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _places(hashed: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The block of a hashed key, and the two bits in it that stand for the key."""
    bits = (F.shiftrightunsigned(hashed, n).bitwiseAND(_BLOCK - 1) for n in (0, 15))
    return F.pmod(F.shiftrightunsigned(hashed, 30), F.lit(blocks)).cast("int"), *bits


def may_hold(rows: DataFrame, hashed: str, keys: DataFrame, flag: str, *, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with a boolean ``flag``: False only if the row's key is not among ``keys``.

    ``hashed`` names the rows' long column with a hash of their key, and
    ``keys`` is a saved table of one column with such hashes.  No row is
    shuffled: the keys become a bit filter that grows with their number.  It
    takes about one other key in 70 for one of them, and more only from some
    130 million keys on, where the filter has reached its full size.
    """
    key = keys.columns[0]
    blocks = min(_MOST_BLOCKS, 1 + keys.count() * filter_bits // _BLOCK)
    block, *bits = _places(F.col(key), blocks)
    marked = keys.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit"))
    filters = save(marked.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    block, *bits = _places(F.col(hashed), blocks)

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))

    columns = [F.col(f"`{c}`") for c in rows.columns if c != flag]
    joined = rows.withColumn("__block", block).join(F.broadcast(filters.withColumnRenamed("block", "__block")), "__block", "left")
    return joined.select(*columns, (is_set(bits[0]) & is_set(bits[1])).alias(flag))


def without(docs: DataFrame, dropped: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``docs`` whose ``keys`` are not among those of ``dropped``.

    NULL keys equal each other.  Only rows that a bit filter of the dropped
    keys can't tell from them are shuffled.
    """
    names = [f"k{i}" for i in range(len(keys))]
    packed = docs.select(F.struct("*").alias("row"), *(F.col(f"`{k}`").alias(n) for k, n in zip(keys, names)))
    gone = save(dropped.select(*(F.col(f"`{k}`").alias(n) for k, n in zip(keys, names))).distinct())
    hashes = gone.select(F.xxhash64(*names).alias("key"))
    marked = may_hold(packed.withColumn("key", F.xxhash64(*names)), "key", hashes, "doubtful")
    same = [marked[n].eqNullSafe(gone[n]) for n in names]
    kept = marked.where("doubtful").join(gone, same, "left_anti").select("row.*")
    return marked.where("NOT doubtful").select("row.*").unionByName(kept)
