"""Check every job's result on sample tables, empty tables, and edge-case tables with every key split."""

import pytest

from tests.support.brute_force import InMemoryTables
from tests.support.building import append_rows, collect_dicts
from tests.support.checking import assert_same_rows, check
from tests.support.running import LOW_LIMIT_CONF, single_file_batch_args, started_ahead
from vitrine.cli import discover_jobs
from vitrine.schemas import TABLE_SCHEMAS

JOBS = discover_jobs()
# Jobs with more than one valid result. Their output must still be independent of the size limits.
NONDETERMINISTIC_JOBS = [
    "approx_keyword_suggestions",
    "approx_similar_images",
    "batch_cluster_images",
    "batch_speed_serve_cycle",
    "cluster_embeddings_by_label",
    "cluster_whole_collection",
    "cold_start_gallery",
    "rebuild_from_image_files",
    "recluster_changed_keywords",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward, tmp_path_factory):
    low_limit_session = spark.newSession()
    for key, value in LOW_LIMIT_CONF.items():
        low_limit_session.conf.set(key, value)
    empty_tables = InMemoryTables(
        append_rows(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
        )
    )
    cases = {
        "sample": (spark, InMemoryTables(sample_dir)),
        "awkward": (low_limit_session, awkward),
        "empty": (spark, empty_tables),
    }

    def run_and_check_job(case: str, name: str) -> None:
        session, tables = cases[case]
        result_df = JOBS[name](
            session, tables.folder, **single_file_batch_args(JOBS[name])
        )
        check(name, result_df, tables)
        if session is low_limit_session and name in NONDETERMINISTIC_JOBS:
            result_dfs = result_df, JOBS[name](spark, tables.folder)
            assert_same_rows(
                *([row.values() for row in collect_dicts(df)] for df in result_dfs)
            )

    with started_ahead(request, run_and_check_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", ["sample", "awkward", "empty"])
def test_result(request, outcomes, case, name):
    outcomes[request.node.name].result()
