"""Results must not depend on executor-local state."""

from halfstar.llm.queries import repeated_substrings
from tests.llm.faults import simulate_executor_loss, repeated_losses
from tests.support import collect_sorted


def test_executor_loss_recomputes_completed_tasks(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    shuffled = spark.range(10).mapInArrow(count_rows, "id BIGINT").repartition(2, "id")
    assert shuffled.collect() == shuffled.collect() and rows_read.value == 10
    simulate_executor_loss(spark)
    assert len(shuffled.collect()) == 10 and rows_read.value == 20


def test_substring_dedup_tolerates_executor_loss_after_each_staged_step(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted(repeated_substrings(spark, data_dir))
    with repeated_losses(spark):
        assert collect_sorted(repeated_substrings(spark, data_dir)) == expected != []
