"""Vector search when the row of a query is repeated."""

import numpy as np
from pyspark.sql import functions as F

from ticketlens.llm.vector_search import top_k


def test_repeated_query_gets_its_matches_once(spark):
    points = np.random.default_rng(4).normal(0, 1, (60, 4))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    frame = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>")
    found = [r["vec_id"] for r in top_k(frame, F.col("vec_id") == 0, k=10).orderBy("rank").collect()]
    whole = np.floor(points * 64).astype(int)
    assert found == [i for i in np.lexsort((np.arange(60), -(whole @ whole[0]))) if i != 0][:10]
