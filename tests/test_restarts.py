"""Check that jobs produce correct results after repeated failures, each injected after a different write.

Tables auto-compact as often as possible so that failures also interrupt compactions.
"""

from itertools import count
from unittest.mock import patch

import pytest

from tests.support.checking import check
from tests.support.running import single_file_batch_args, started_ahead, stopping
from vitrine.cli import discover_jobs
from vitrine.sinks.upserts import UpsertTable

JOBS = discover_jobs()
RESTARTABLE_JOBS = [
    name for name, job in JOBS.items() if ".streaming." in job.__module__
] + [
    "batch_cluster_images",
    "recluster_changed_keywords",
    "merge_image_cells",
    "resume_point_file_clustering",
    "incremental_centre_updates",
    "import_photo_folder",
    "reclaim_store_space",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    remaining_writes = {}

    def is_last_write(path: str) -> bool:
        name = path.removeprefix(f"{root}/").partition("/")[0]
        return name in remaining_writes and next(remaining_writes[name]) == 0

    def run_with_restarts(name: str) -> None:
        for allowed_writes in count():
            remaining_writes[name] = count(allowed_writes, -1)
            try:
                result = JOBS[name](
                    spark,
                    awkward.folder,
                    f"{root}/{name}",
                    **single_file_batch_args(JOBS[name]),
                )
            except Exception as error:
                if "stopped after" not in str(error):
                    raise
            else:
                assert allowed_writes > 0
                return check(name, result, awkward)

    with stopping(is_last_write), patch.object(
        UpsertTable, "compact_after", 2
    ), started_ahead(request, run_with_restarts) as futures:
        yield futures


@pytest.mark.parametrize("name", RESTARTABLE_JOBS)
def test_result_is_correct_after_restarts(request, outcomes, name):
    outcomes[request.node.name].result()
