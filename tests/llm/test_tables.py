from pathlib import Path

import pytest

from barriometer.llm.exact_dedup import drop_exact_copies
from barriometer.llm.jaccard_join import drop_near_duplicates
from barriometer.llm.tables import materialize
from barriometer.runtime import scratch_space
from tests.llm.corpus import generate_text, table


def list_checkpoint_files(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))


def test_scratch_space_cleans_up_only_its_own_checkpoints_on_failure(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    files_before = list_checkpoint_files(spark)
    with pytest.raises(InterruptedError), scratch_space(spark):
        saved_df = materialize(materialize(existing_df), str(tmp_path / "named"))
        assert list_checkpoint_files(spark) > files_before
        raise InterruptedError
    assert list_checkpoint_files(spark) == files_before
    assert existing_df.count() == saved_df.count() == 3


@pytest.mark.parametrize(
    "drop, kept_id", [(drop_exact_copies, 2), (drop_near_duplicates, 1)]
)
def test_deduplication_does_not_leak_checkpoint_files(spark, drop, kept_id):
    files_before = list_checkpoint_files(spark)
    deduplicated_df = drop(
        table(
            spark,
            [
                (1, generate_text(1, 40)),
                (2, generate_text(1, 40)),
                (3, generate_text(3, 40)),
            ],
        )
    )
    assert list_checkpoint_files(spark) == files_before
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [kept_id, 3]
