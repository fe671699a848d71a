import numpy as np
from pyspark.sql import functions as F

from barriometer.llm.kernels.arrays import mix64
from barriometer.llm.recurrence import find_duplicate_entries


def test_duplicate_keys_are_found_and_evenly_partitioned_despite_skew(spark, settings):
    def build_entries(batch):
        ids = batch["doc_id"].to_numpy()
        keys = np.where(ids < 9000, 7, np.where(ids < 18_000, ids // 2, ids))
        return {"key": mix64(keys).view(np.int64), "doc_id": ids}

    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs_df = spark.range(27_000).selectExpr("id * 7 % 27000 AS doc_id", "'' AS text")
    duplicates = (
        find_duplicate_entries(docs_df, build_entries, ["doc_id"], buckets=400)
        .select("doc_id", F.spark_partition_id())
        .toArrow()
    )
    assert sorted(duplicates[0].to_pylist()) == list(range(18_000))
    assert np.bincount(duplicates[1]).max() < 1.5 * 18_000 / 8
