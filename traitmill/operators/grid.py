"""An all-pairs self-join for reports that compare catalogue entries, such as segments."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from traitmill.session import get_shuffle_partitions


def tiled_self_join(df: DataFrame, key: str) -> DataFrame:
    """Return each pair of rows once, with columns suffixed `_a` and `_b` and the lower key first.

    The output is inherently quadratic. It is computed in square tiles distributed across the
    cluster, so nothing is broadcast and each row is shuffled once per tile rather than per pair.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    tiles_per_side = 2 * math.isqrt(num_partitions)

    def replicate_to_tiles(suffix: str, other_suffix: str) -> DataFrame:
        return df.select(
            *[col(name).alias(f"{name}_{suffix}") for name in df.columns],
            pmod(xxhash64(key), lit(tiles_per_side))
            .cast("int")
            .alias(f"_tile_{suffix}"),
            explode(sequence(lit(0), lit(tiles_per_side - 1))).alias(
                f"_tile_{other_suffix}"
            ),
        ).repartition(num_partitions, "_tile_a", "_tile_b")

    pairs = replicate_to_tiles("a", "b").join(
        replicate_to_tiles("b", "a").hint("merge"), ["_tile_a", "_tile_b"]
    )
    return pairs.filter(col(f"{key}_a") < col(f"{key}_b")).drop("_tile_a", "_tile_b")
