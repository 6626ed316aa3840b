"""Physical plan checks for column pruning, shuffles and Python UDF evaluation."""

import re

import pytest

from creditloom.plans import conversion, encoding, feature_tables, measures, splitting
from tests.support import get_physical_plan

SHUFFLE_PATTERN = re.compile(
    r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)"
)


@pytest.mark.parametrize(
    "job",
    [
        conversion.derive_features,
        encoding.one_hot_encode,
        encoding.category_group_scores,
        encoding.assign_quantile_bins,
        measures.minmax_scale,
        measures.fill_missing_median,
        measures.imputer_training_inputs,
        splitting.random_train_test_split,
        feature_tables.prepare_prototype_table,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not SHUFFLE_PATTERN.search(plan)
    assert "Python" not in plan and "NestedLoop" not in plan


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(conversion.parse_credit_months(spark, small_dir))
    schemas = set(re.findall(r"ReadSchema: (\S+)", plan))
    assert schemas == {"struct<loan_id:bigint,earlies_credit_mon:string>"}


@pytest.mark.parametrize("job, calls", [(feature_tables.tree_model_inputs, 2)])
def test_inference_udfs_run_once_per_row_in_arrow_batches(spark, small_dir, job, calls):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("ArrowEvalPython") == calls
    assert "BatchEvalPython" not in plan and not SHUFFLE_PATTERN.search(plan)
