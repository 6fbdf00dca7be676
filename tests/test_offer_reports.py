from eventfold.plans import offer_reports


def test_exact_repeats_are_compared_in_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(offer_reports, "COMPARED_PER_TASK", 2)
    rows = spark.createDataFrame([(i % 40, None if i % 2 else "x") for i in range(100)], "a long, b string")
    found = offer_reports.exact_repeats(rows)
    assert found.first().exact_repeats == 60
    assert "hashpartitioning(a" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 50), REPARTITION_BY_NUM" in plan
    assert offer_reports.exact_repeats(rows.limit(0)).first().exact_repeats == 0
