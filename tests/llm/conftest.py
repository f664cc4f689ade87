import re

import pytest


@pytest.fixture
def no_python_on_executors(spark):
    """Fail the test if any of its queries, including intermediate ones, sent rows to Python workers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    yield
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    assert plans and not any(
        re.search("EvalPython|InPandas|InArrow", plan) for plan in plans
    )
