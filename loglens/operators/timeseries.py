"""Per-window error series: a gap-free window grid and exponential smoothing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.columns import floor_time
from loglens.operators.alerts import Rule, code_count_columns, explode_rule_counts, one_rule_per_code


def window_grid_counts(requests: DataFrame, rules: list[Rule], seconds: int) -> DataFrame:
    """Watched-error counts for every window from the first to the last one with a valid line.

    Windows without traffic are present with count 0.  The grid is generated
    from the span (one row) with ``sequence``; its size depends on the time
    span and the window length, not on the data volume.
    """
    rules = one_rule_per_code(rules)
    counted = (
        requests.where(F.col("is_valid"))
        .groupBy(floor_time("ts", seconds).alias("window_start"))
        .agg(*code_count_columns(rules))
    )
    span = counted.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    grid = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {int(seconds)} SECONDS"))).alias("window_start")
    )
    full = grid.join(counted, "window_start", "left").fillna(0, subset=[f"_n{r.error_code}" for r in rules])
    return explode_rule_counts(full, rules, ["window_start"]).select("window_start", "error_code", "error_count")


EWMA_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("prior_baseline", T.DoubleType()),
        T.StructField("baseline", T.DoubleType()),
    ]
)


def ewma_by_code(series: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted baseline of ``error_count`` per ``error_code`` over ``window_start``.

    ``baseline_1 = c_1`` and ``baseline_t = alpha * c_t + (1 - alpha) * baseline_(t-1)``.
    The recurrence is sequential, so each code's series (one row per window,
    already aggregated) is smoothed in one pandas call.
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_start").reset_index(drop=True)
        counts = pdf["error_count"].astype("float64").to_numpy()
        baseline = np.empty(len(counts))
        level = counts[0] if len(counts) else 0.0
        for i, c in enumerate(counts):
            level = c if i == 0 else alpha * c + (1.0 - alpha) * level
            baseline[i] = level
        prior = pd.Series(baseline).shift(1)
        return pd.DataFrame(
            {
                "window_start": pdf["window_start"],
                "error_code": pdf["error_code"].astype("int32"),
                "error_count": pdf["error_count"].astype("int64"),
                "prior_baseline": prior,
                "baseline": baseline,
            }
        )

    return series.groupBy("error_code").applyInPandas(smooth, EWMA_SCHEMA)
