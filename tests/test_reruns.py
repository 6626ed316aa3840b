"""Rerunning a job in the same output directory picks up changes to its inputs."""

from dataclasses import replace

import pytest

from creditloom.plans import feature_tables
from creditloom.session import run_concurrently
from creditloom.sources.schemas import UNLABELLED
from tests.odd_tables import make_edge_case_tables, write_data_folder, write_rows
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job, changed, options",
    [
        (feature_tables.prepare_new_loans, UNLABELLED, {}),
    ],
)
def test_rerun_on_changed_data_matches_fresh_run(
    spark, odd_dir, outputs, tmp_path, job, changed, options
):
    data_dir = write_data_folder(tmp_path / "data", make_edge_case_tables(), odd_dir)
    job(spark, data_dir, outputs.folder.path, **options)
    write_rows(
        tmp_path / "data" / f"{changed}.parquet",
        changed,
        make_edge_case_tables(seed=6)[changed],
    )
    rerun, fresh_run = run_concurrently(
        spark,
        lambda: job(spark, data_dir, outputs.folder.path, **options).toArrow(),
        lambda: job(spark, data_dir, **options).toArrow(),
    )
    assert_same_rows(rerun, fresh_run)


def test_prepared_tables_are_rebuilt_when_fitted_preprocessing_changes(
    spark, odd_dir, outputs
):
    new_loans_job = feature_tables.prepare_new_loans
    training_job = feature_tables.prepare_training_tables
    version_counts = []
    for job in (new_loans_job, new_loans_job, training_job, new_loans_job):
        job(spark, odd_dir, outputs.folder.path)
        version_counts.append(len(outputs.history(f"prepared/{UNLABELLED}")))
    assert version_counts == [1, 1, 1, 2]
