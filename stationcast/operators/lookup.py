"""Size-aware joins that broadcast a table only if its measured size is small enough."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from stationcast.functions.numeric import quoted
from stationcast.grains import KEY_COLUMNS
from stationcast.runtime.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# A key with more rows than this is salted into buckets of about that size. Only the most frequent keys are salted.
HOT_ROWS = 250_000
MAX_HOT_KEYS = 100_000

_SLOT_BYTES = 16


def join_large(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = KEY_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join two large tables on a join key that is not skewed.

    Without the hint, Spark would estimate their sizes from the compressed files and might broadcast
    a table that is many times larger in memory.
    """
    return left.join(right.hint("merge"), list(on), how)


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with one row per key, for joining to data that may have skewed keys."""

    table: DataFrame
    is_small: bool

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from a table that is cheap to re-read, scanning it to estimate its size."""
        size_exprs = [str(_SLOT_BYTES * len(table.columns))]
        for field in table.schema:
            if isinstance(field.dataType, StringType | BinaryType):
                size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
            elif isinstance(field.dataType, ArrayType) and isinstance(
                field.dataType.elementType, NumericType
            ):
                size_exprs.append(
                    f"{_SLOT_BYTES}L * coalesce(array_size({quoted(field.name)}), 0)"
                )
            elif not isinstance(field.dataType, AtomicType):
                size_exprs.append(
                    f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
                )
        size_bytes = table.selectExpr(
            f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()[0]
        return cls(table, size_bytes <= BROADCAST_BYTES)

    @classmethod
    def computed(cls, table: DataFrame) -> "Lookup":
        """Materialize a table so it is computed only once, and create a lookup from it."""
        return cls.stored(materialize(table, "lookup"))

    def select(self, *columns: Column | str) -> "Lookup":
        return Lookup(self.table.select(*columns), self.is_small)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti.

        A small table is broadcast. A large one uses a salted join, counting ``df`` by key to find hot keys.
        Only those keys' lookup rows are replicated, and their rows in ``df`` are salted by a hash of ``spread_by``.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        # Cast so that equal keys hash the same on both sides, even if one is int and the other bigint.
        dtypes = dict(self.table.dtypes)
        salt_col = f"salt_{uuid.uuid4().hex}"
        key_hash = F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in on))
        hot_key_counts = (
            df.groupBy(key_hash.alias("key")).count().filter(F.col("count") > HOT_ROWS)
        )
        top_keys = hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
        hot_keys = materialize(
            top_keys.selectExpr(
                f"struct(key, ceil(count / {HOT_ROWS}) AS parts) AS {salt_col}"
            ),
            "hot-keys",
        )
        num_buckets = F.coalesce(F.col(f"{salt_col}.parts"), F.lit(1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return side_df.join(
                F.broadcast(hot_keys), key_hash == F.col(f"{salt_col}.key"), "left"
            ).withColumn(salt_col, salt)

        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_buckets))
        return salted_df.join(replicated_df.hint("merge"), [*on, salt_col], how).drop(
            salt_col
        )


def join_size_aware(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``right`` if it is small enough, otherwise use :func:`join_large`.

    ``right`` is scanned to estimate its size, so it must be cheap to re-read.
    """
    if Lookup.stored(right).is_small:
        return left.join(F.broadcast(right), list(on), how)
    return join_large(left, right, on, how)
