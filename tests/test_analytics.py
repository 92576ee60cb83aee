import math

import numpy as np
import pandas as pd


def _tx(spark, d):
    return spark.read.parquet(f"{d}/transactions.parquet")


def test_heavy_hitter_summary_is_exact_for_few_keys(spark):
    from cardledger.operators.sketches import heavy_hitters

    # Made-up ids: key 7 holds half of the rows, the rest are spread thin.
    rows = [(7,)] * 500 + [(i,) for i in range(1000, 1500)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "card_id long").repartition(4)
    got = {r.key: r.est for r in heavy_hitters(df, "card_id", 0.01, 0.0005).collect()}
    assert got == {7: 500.0}
