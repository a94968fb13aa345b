"""Tests that pipeline steps are evaluated lazily and at most once."""

import pytest

from belfry.plans.steps import Step, Pipeline


def make_diamond_dag(spark, source) -> Pipeline:
    class DiamondPipeline(Pipeline):
        top = Step(source)
        left = Step(lambda df: df.filter("id < 1"), top)
        right = Step(lambda df: df.filter("id > 1"), top)
        bottom = Step(lambda left_df, right_df: left_df.union(right_df), left, right)
        unused = Step(lambda: pytest.fail("nothing asked for this step"))

    return DiamondPipeline(spark, {})


def test_shared_dependency_is_computed_once(spark):
    calls = []

    def read_source():
        calls.append("top")
        return spark.range(3)

    pipeline = make_diamond_dag(spark, read_source)
    assert pipeline.bottom.count() == 2
    assert pipeline.bottom is pipeline.bottom
    assert calls == ["top"]


def test_failed_dependency_is_not_retried_by_downstream_steps(spark):
    calls = []

    def read_source():
        calls.append("top")
        raise OSError("unreadable")

    with pytest.raises(OSError, match="unreadable"):
        make_diamond_dag(spark, read_source).named("bottom")
    assert calls == ["top"]


def test_subclass_can_materialize_and_override_inherited_steps(spark):
    class BasePipeline(Pipeline):
        detailed = Step(lambda: spark.range(3))
        some = Step(lambda: spark.range(2))
        both = Step(lambda left_df, right_df: left_df.union(right_df), some, detailed)

    class DerivedPipeline(BasePipeline):
        also_shared = frozenset({"detailed"})
        some = Step(lambda df: df.filter("id < 2"), BasePipeline.detailed)

    base = BasePipeline(spark, {})
    derived = DerivedPipeline(spark, {})
    assert base.both.count() == derived.both.count() == 5
    assert not base.both.inputFiles()
    assert derived.some.inputFiles() == derived.detailed.inputFiles() != []
