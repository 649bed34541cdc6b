from shelfcast.operators import interactions as ia


def test_long_histories_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ia, "TASK_ROWS", 10)
    assert ia.task_parts(spark.range(200)) == 20
    assert ia.task_parts(spark.range(5)) is None


def test_tasks_stay_small_below_the_number_of_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(ia, "TASK_ROWS", 10)
    assert ia.task_parts(spark.range(11)) == max(2, spark.sparkContext.defaultParallelism)
