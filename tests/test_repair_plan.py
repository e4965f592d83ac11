"""Looking for double loads in a large raw table."""

from eventyard.plans.repair import double_loads
from eventyard.session import run_dir


def test_rows_are_not_shuffled_to_find_few_double_loads(spark):
    path = run_dir(spark, "test-double-loads")
    spark.range(100_000).selectExpr("id", "md5(string(if(id = 99999, 7, id))) AS message_id", "md5(string(-id)) AS attributes").write.parquet(path)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100000")  # far less than the table
    try:
        found = double_loads(spark.read.parquet(path))
        assert [r["id"] for r in found.collect()] == [99999]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
