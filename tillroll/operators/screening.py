"""Bloom filter pre-filtering: find rows that may match a large key set without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import Sized, get_broadcast_threshold, sized
from tillroll.sources.folders import materialize

# Bytes of the broadcast threshold budgeted for each 64-bit word of a Bloom filter.
_WORD_BYTES = 32
_MIN_WORDS = 1024


def flag_bloom_candidates(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for every row whose keys are in `lookup_df` and for false positives.

    Key types must match on both sides. The Bloom filter is always sized to fit in a broadcast, so
    the false positive rate grows with the number of keys.
    """
    if facts.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise ValueError("Keys of different types have different hashes")
    key_hash = F.xxhash64(*keys)
    num_words = max(get_broadcast_threshold(facts) // _WORD_BYTES, _MIN_WORDS)
    word_index = (F.shiftrightunsigned(key_hash, 18) % num_words).alias("_word")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_filter = materialize(
        lookup_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        facts.select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .select(
            *facts.columns,
            (F.zeroifnull("_bits").bitwiseAND(mask) == mask).alias(flag_col),
        )
    )


def filter_by_keys(
    facts: DataFrame,
    lookup: DataFrame | Sized,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Run a left_semi or left_anti `lookup_join` on materialized facts with a low match rate.

    If `lookup` is too large to broadcast, only facts that pass a Bloom filter are shuffled.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"A filter cannot be a {how} join")
    if not isinstance(lookup, Sized):
        lookup = sized(lookup)
    if (
        lookup.fits_broadcast
        or facts.select(*keys).dtypes != lookup.rows.select(*keys).dtypes
    ):
        return lookup_join(facts, lookup, keys, how, null_safe)
    flagged = flag_bloom_candidates(facts, lookup.rows, keys, "_suspect")
    filtered = lookup_join(
        flagged.filter("_suspect").drop("_suspect"), lookup, keys, how, null_safe
    )
    if how == "left_semi":
        return filtered
    return filtered.union(flagged.filter("NOT _suspect").drop("_suspect"))
