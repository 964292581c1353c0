"""Find IDs missing from a large table, using bitmaps to avoid shuffling one row per ID."""

from pyspark.sql import DataFrame

from tallyhouse.functions.bitmaps import bit_mask, decode_bitmap_word, word_index
from tallyhouse.operators.frames import named_columns
from tallyhouse.operators.joins import prefilter_by_keys


def find_missing_ids(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null integer IDs in column `key` of `df` that are missing from `reference_df`."""
    word_expr = f"{word_index(key)} as word"
    mask = bit_mask(key)
    input_bits = df.selectExpr(word_expr, f"{mask} as wanted", "0L as held")
    reference_bits = prefilter_by_keys(reference_df.select(key), df, key).selectExpr(
        word_expr, "0L as wanted", f"{mask} as held"
    )
    missing_bits = (
        input_bits.unionByName(reference_bits)
        .groupBy("word")
        .agg(*named_columns(bits="bit_or(wanted) & ~bit_or(held)"))
    )
    return missing_bits.filter("bits != 0").selectExpr(
        f"explode({decode_bitmap_word('word', 'bits')}) as {key}"
    )
