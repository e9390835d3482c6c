from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.support import create_df, collect_sorted
from tillhouse.operators.expectations import Rule, append_with_expectations, rule_counts
from tillhouse.sources.tables import AppendTable

RULES = [Rule("positive", "id > 0", "drop"), Rule("even", "id % 2 = 0", "warn")]


def test_rules_evaluate_every_row_and_treat_null_as_failure(spark, path):
    table = AppendTable(spark, path)
    append_with_expectations(
        table, create_df(spark, "id int", zip([None, -1, 0, 1, 2])), RULES
    )
    assert collect_sorted(table.read()) == [(1,), (2,)]
    assert collect_sorted(rule_counts(table)) == [
        (1, "even", "warn", 2, 3),
        (1, "positive", "drop", 2, 3),
    ]


def test_empty_batch_records_zero_counts(spark, path):
    table = AppendTable(spark, path)
    append_with_expectations(
        table, spark.range(9).filter("id > 9").repartition(2), RULES
    )
    assert collect_sorted(rule_counts(table), "passed", "failed") == [(0, 0), (0, 0)]


def test_task_retries_do_not_double_count(spark, path):
    def fail_first_attempt(row_id):
        if row_id % 5000 == 4000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")
        return row_id

    df = spark.range(10_000, numPartitions=2).select(
        udf(fail_first_attempt, "long")("id").alias("id")
    )
    table = AppendTable(spark, path)
    append_with_expectations(table, df, RULES)
    assert collect_sorted(table.read()) == [(row_id,) for row_id in range(1, 10_000)]
    assert collect_sorted(rule_counts(table), "passed", "failed") == [
        (5000, 5000),
        (9999, 1),
    ]
