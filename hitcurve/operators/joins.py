"""Null-safe equi-joins, where null keys match each other as they do in ``groupBy``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum Bloom filter size in 64-bit words, regardless of key count, and the number of bits each key sets in its word.
_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def join_on_keys(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join on identically named keys, keeping the key columns from ``rows``.

    Null-safe keys also force a separate shuffle of ``right_df``, even if it was just aggregated by the same keys.
    Adaptive query execution needs that shuffle to split a skewed key's rows across tasks.
    Spark decides whether to broadcast ``right_df`` based on its size.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], **defaults: object
) -> DataFrame:
    """Left join to ``lookup_df``, which must have one row per key. ``defaults`` fill nulls in the named columns."""
    joined_df = join_on_keys(rows, lookup_df, keys, "left")
    return joined_df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a deterministic 64-bit hash of the key columns, aliased as ``key_hash``."""
    return xxhash64(*keys).alias("key_hash")


def split_by_bloom_filter(
    rows: DataFrame,
    keys: Sequence[str],
    hashes_df: DataFrame,
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose :func:`key_hash` may be in ``hashes_df`` and those whose hash definitely is not.

    The hashes are broadcast as a Bloom filter of at most ``num_words`` rows, so ``rows`` is not shuffled. The first
    result may contain false positives and needs an exact check. A large hash set only raises the false positive rate.
    """

    def get_word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 6 * _BITS_PER_KEY), lit(num_words))

    def build_bitmask(hash_col: Column) -> Column:
        bit_positions = (
            shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        return reduce(
            lambda mask, bit: mask.bitwiseOR(bit),
            (
                call_function("shiftleft", lit(1).cast("bigint"), position)
                for position in bit_positions
            ),
        )

    build_hash = col("key_hash")
    probe_hash = key_hash(keys)
    bloom_filter_df = hashes_df.groupBy(get_word_index(build_hash).alias("_word")).agg(
        bit_or(build_bitmask(build_hash)).alias("_bits")
    )
    joined_df = rows.join(
        broadcast(bloom_filter_df), get_word_index(probe_hash) == col("_word"), "left"
    )
    might_contain = zeroifnull("_bits").bitwiseAND(
        build_bitmask(probe_hash)
    ) == build_bitmask(probe_hash)
    return joined_df.filter(might_contain).select(*rows.columns), joined_df.filter(
        ~might_contain
    ).select(*rows.columns)
