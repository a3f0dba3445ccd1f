"""Physical plans: native expressions only, filters and column pruning at the scan."""

import io
from contextlib import redirect_stdout

from blotter.plans import explore, frames, profiling


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_has_no_python(spark, sf001):
    for job in (frames.severity_model_frame, frames.crime_type_model_frame, frames.time_features, explore.taxonomy_rollup):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_histogram_prunes_and_pushes(spark, sf001):
    plan = _plan(profiling.code_histogram(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("district" not in line for line in scan)
    assert "PushedFilters" in plan and "offense_code" in plan


def test_ranking_groups_before_any_single_partition(spark, sf001):
    plan = _plan(explore.district_ranking(spark, sf001))
    # The only global step runs after the aggregation by district.
    assert "HashAggregate" in plan
    assert plan.index("hashpartitioning(district") < plan.index("SinglePartition")
