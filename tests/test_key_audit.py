"""The key audit finds every repeated key, and its tasks do not grow with the table."""

from legwise.sources import warehouse


def test_tasks_follow_the_number_of_keys(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "KEYS_PER_TASK", 10)
    keys = spark.createDataFrame([(i // 2 if i < 40 else i, None) for i in range(200)], "a int, b string")
    found = warehouse._repeated_keys(keys)
    assert {tuple(r) for r in found.collect()} == {(i, None, 2) for i in range(20)}
    assert "hashpartitioning(a" in found._jdf.queryExecution().toString()
    assert found.rdd.getNumPartitions() == 21
