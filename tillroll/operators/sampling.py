"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_per_group


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly `size` rows per group, or all rows if the group has fewer.

    Each row gets an exponentially distributed arrival time derived from a hash of its values, and
    the earliest rows are selected, so the sample is independent of row order and partitioning.
    Duplicate rows need independent times. They are counted first, and only their earliest `size`
    times are generated, as cumulative sums of inter-arrival times: the minimum of n i.i.d.
    exponential variables is exponential with n times the rate.
    """
    cols = df.columns
    row_hash = F.xxhash64(F.lit(seed), *cols, *[F.isnull(name) for name in cols])
    distinct_rows = df.groupBy(*cols).agg(
        F.count("*").alias("_copies"), row_hash.alias("_hash")
    )

    def interarrival_time(draw_index):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", draw_index), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / (F.col("_copies") - draw_index)

    draw_indices = F.sequence(F.lit(0), F.least("_copies", F.lit(size)).cast("int") - 1)
    prefix_indices = F.sequence(F.lit(0), F.col("_draw"))
    arrival_time = F.aggregate(
        prefix_indices, F.lit(0.0), lambda acc, i: acc + interarrival_time(i)
    )
    candidates = distinct_rows.withColumn("_draw", F.explode(draw_indices)).withColumn(
        "_wait", arrival_time
    )
    return top_per_group(candidates, keys, ["_wait", "_hash"], size).select(*cols)
