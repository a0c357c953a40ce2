"""Small examples with hand-computed results, covering ties, boundary values and nulls.

Vectors are specified by their leading values, so most distances are one-dimensional. The statuses are synthetic.
"""

from math import inf, nan

import pytest

from tests.support.building import (
    append_rows,
    at,
    cell,
    make_cluster_row,
    descriptor,
    encoded,
    event,
    make_image_row,
    collect_dicts,
    make_speed_write_row,
    status,
    version,
)
from tests.support.checking import assert_same_rows
from tests.support.running import started_ahead
from vitrine.cli import discover_jobs

# The current centres of "cat" are at 0, 10 and 10 (a duplicate). Image "m" is equidistant from 0 and 10.
CLUSTERS = [
    make_cluster_row("cat", 1, 0, "a", 100),
    make_cluster_row("cat", 2, 1, "a", 0),
    make_cluster_row("cat", 5, 1, "y", 10),
    make_cluster_row("cat", 7, 1, "lost", 10),
    make_cluster_row("owl", 1, 1, "broken", 3),
]
IMAGES = [
    make_image_row("a", "cat", 0, path="/a"),
    make_image_row("b", "cat", 0, path="/b"),
    make_image_row("c", "cat", 1, path="/a"),
    make_image_row("m", "cat", 5),
    make_image_row("x", "cat", 12, path="/x"),
    make_image_row("y", "cat", 8, path="/y"),
    make_image_row("other", "Cat", 0),
    make_image_row("lost", None, 4),
    ("broken", "owl", "/a", encoded(descriptor(nan)), at(0)),
    ("waiting", "cat", None, None, at(0)),
]
IMAGE_AND_CLUSTER_TABLES = {"images": IMAGES, "batch_clusters": CLUSTERS}
KEYWORDS = [("cat",), ("Cat",), ("cafe",), ("two words",), ("",)]


def media(*entries):
    return [entry and dict(zip(("type", "url"), entry)) for entry in entries]


# Maps each job name to its input tables and expected rows.
EXAMPLES = {
    "assign_images": (
        IMAGE_AND_CLUSTER_TABLES,
        [
            (name, "cat", 2, 0, distance)
            for name, distance in zip("abcm", [0.0, 0.0, 1.0, 5.0])
        ]
        + [("x", "cat", 5, 1, 2.0), ("y", "cat", 5, 1, 2.0)],
    ),
    "nearest_image_per_centre": (
        IMAGE_AND_CLUSTER_TABLES,
        [
            ("cat", 2, "a", 0.0, "a", 0.0, False),
            ("cat", 5, "x", 2.0, "x", 2.0, True),
            ("cat", 7, "x", 2.0, None, None, True),
        ],
    ),
    "seeding_weights": (
        IMAGE_AND_CLUSTER_TABLES,
        [
            ("c", "cat", 1.0, 1.0, 34.0),
            ("m", "cat", 25.0, 26.0, 34.0),
            ("x", "cat", 4.0, 30.0, 34.0),
            ("y", "cat", 4.0, 34.0, 34.0),
        ],
    ),
    "find_empty_clusters": (
        IMAGE_AND_CLUSTER_TABLES,
        [("cat", 1, "absent"), ("cat", 3, "absent"), ("cat", 7, "duplicate")]
        + [("owl", 1, "no_members"), ("owl", 2, "absent"), ("owl", 3, "absent")],
    ),
    "top_images_per_cluster": (
        IMAGE_AND_CLUSTER_TABLES,
        [
            ("cat", 2, 1, "a", "/a", 0.0),
            ("cat", 2, 2, "b", "/b", 0.0),
            ("cat", 5, 1, "x", "/x", 2.0),
            ("cat", 5, 2, "y", "/y", 2.0),
        ],
    ),
    "similar_images_to_representatives": (
        IMAGE_AND_CLUSTER_TABLES
        | {"images": [*IMAGES, make_image_row("z", "cat", 16)]},
        [
            ("cat", 2, rank, *pair)
            for rank, pair in enumerate(zip("bcmyx", [0.0, 1.0, 5.0, 8.0, 12.0]), 1)
        ]
        + [
            ("cat", 5, rank, *pair)
            for rank, pair in enumerate(zip("mxcab", [3.0, 4.0, 7.0, 8.0, 8.0]), 1)
        ],
    ),
    "build_cluster_snapshots": (
        IMAGE_AND_CLUSTER_TABLES,
        [
            (
                "cat",
                version(1),
                [*map(descriptor, (0, 10, 10))],
                ["a", "y", "lost"],
                [*map(descriptor, (0, 8, 4))],
            ),
            ("owl", version(1), [descriptor(3)], ["broken"], [None]),
        ],
    ),
    "cluster_quality": (
        IMAGE_AND_CLUSTER_TABLES
        | {"images": [*IMAGES, make_image_row("z", "cat", 10)]},
        [
            (
                "cat",
                version(0),
                7,
                2 * 100.0**2 + 99**2 + 95**2 + 88**2 + 92**2 + 90**2,
                664 / 7,
                100.0,
                None,
            ),
            ("cat", version(1), 7, 34.0, 10 / 7, 5.0, (1 + 1 + 8 / 9) / 7),
        ],
    ),
    "cluster_outliers": (
        IMAGE_AND_CLUSTER_TABLES
        | {
            "images": [
                *IMAGES[:4],
                make_image_row("at", "cat", 10),
                make_image_row("twice the mean", "cat", 12),
            ]
        },
        [("m", "cat", 2, 25.0, 6.5)],
    ),
    "cluster_migration": (
        IMAGE_AND_CLUSTER_TABLES
        | {
            "batch_clusters": [
                *CLUSTERS,
                make_cluster_row("cat", 1, 0.5, "a", 2),
                make_cluster_row("cat", 2, 0.5, "a", 0),
            ]
        },
        [("cat", 1, 2, 2, 0.5), ("cat", 1, 5, 2, 0.5), ("cat", 2, 2, 2, 1.0)],
    ),
    "batch_convergence_report": (
        {
            "batch_clusters": [
                *(
                    make_cluster_row("cat", number, hours, "a")
                    for number in (1, 2, 3)
                    for hours in (0, 1)
                ),
                *(
                    make_cluster_row("cat", number, 2, "a", shift)
                    for number, shift in [(1, 0), (2, 0.0009), (3, 0.001)]
                ),
                make_cluster_row("cat", 4, 3, "a"),
                make_cluster_row("owl", 1, 0, "a"),
            ]
        },
        [
            ("cat", version(1), version(0), 3, 3, 0.0, True),
            ("cat", version(2), version(1), 3, 2, 0.001, False),
            ("cat", version(3), version(2), 0, 0, None, False),
        ],
    ),
    "keyword_feature_profile": (
        {
            "images": [
                make_image_row("a", "cat", 0),
                make_image_row("b", "cat", -0.0),
                make_image_row("c", "cat", 3),
                *IMAGES[6:],
            ]
        },
        [
            ("cat", 4, 3, 2, descriptor(1), 6.0),
            ("Cat", 1, 1, 1, descriptor(0), 0.0),
            ("owl", 1, 0, 0, None, None),
        ],
    ),
    "check_vector_dimensions": (
        {
            "images": [
                (name, "cat", None, features, at(0))
                for name, features in zip(
                    "AZabcd",
                    ["", encoded([nan, 1]), encoded([1]), encoded([1]), "AAAA", None],
                )
            ]
        },
        [("cat", 3, 2, 1, 2, 2)],
    ),
    "export_feature_vectors": (
        {
            "embeddings": [
                (1, [1.0, -0.0], None),
                (2, [], 0),
                (3, None, 0),
                (4, [inf], 0),
                (5, [None], 0),
            ]
        },
        [(1, 2, "P/AAAAAAAACAAAAAAAAAAA==")],
    ),
    "rank_served_members": (
        {
            "images": IMAGES,
            "speed_writes": [
                make_speed_write_row("cat", 0, 2, 0, [0], [5], "m"),
                make_speed_write_row("cat", 0, 1, 9, [0], [0], "a"),
                make_speed_write_row("owl", 3, 1, 0, [0, 3], [4], "o"),
            ],
        },
        [("cat", 0, "m", 5.0, 3, 0.0), ("owl", 3, "o", 5.0, 0, None)],
    ),
    "find_due_snapshots": (
        {
            "batch_clusters": [
                make_cluster_row(name, n, hours, "a")
                for name in "abc"
                for n in (1, 2)
                for hours in (0, 1, 2)
            ],
            "speed_writes": [
                make_speed_write_row(name, 0, hours, batch, [], [], "x")
                for name, hours, batch in [
                    ("a", 1, 2),
                    ("b", 1, 1),
                    ("b", 5, 0),
                    ("d", 1, 0),
                ]
            ],
        },
        [("b", version(2), version(1), 1), ("c", version(2), None, 3)],
    ),
    "latest_image_cells": (
        {
            "image_cells": [
                *(
                    cell("r", "note", hours, value)
                    for hours, value in [(0, "z"), (1, "a"), (1, "a"), (1, "B")]
                ),
                cell("r", "note", 2, None),
                cell("r", "note", 3, "elsewhere", family="meta"),
            ]
        },
        [("r", "note", "a", at(1), 3)],
    ),
    "audit_image_store": (
        {
            "images": IMAGES[:4],
            "image_cells": [
                cell("a", "image_path", 0, "/a"),
                cell("n", "image_path", 0, "/a"),
                cell("n", "image_path", -9, "/old"),
                cell("n", "image_path", 1, "//a", family="meta"),
            ],
            "image_files": [
                ("/b", at(0), b""),
                ("/old", at(0), b""),
                ("//a", at(0), b"123"),
            ],
        },
        [("/a", "missing_file", 3, None), ("//a", "orphan_file", 0, 3)],
    ),
    "audit_representatives": (
        IMAGE_AND_CLUSTER_TABLES
        | {
            "image_files": [("/a", at(0), b"")],
            "speed_writes": [
                make_speed_write_row("cat", 4, 1, 0, [], [], "a"),
                make_speed_write_row("cat", 4, 2, 0, [], [], "gone"),
            ],
        },
        [
            ("batch", "cat", 0, "a", "ok"),
            ("batch", "cat", 1, "y", "no_file"),
            ("batch", "cat", 2, "lost", "other_keyword"),
            ("batch", "owl", 0, "broken", "bad_features"),
            ("speed", "cat", 4, "gone", "no_image"),
        ],
    ),
    "match_tracked_keywords": (
        {
            "tracked_keywords": KEYWORDS,
            "statuses": [
                *[status(1, 0, "#CAT and cat_fan")] * 2,
                status(2, 1, "café two words"),
                status(3, 2, "café cat1 catish"),
                status(4, 3, None),
            ],
        },
        [(1, "cat", at(0)), (1, "Cat", at(0)), (2, "cafe", at(1))],
    ),
    "flatten_photo_urls": (
        {
            "statuses": [
                (
                    1,
                    at(0),
                    None,
                    media(None, ("photo", "u"), ("Photo", "v")),
                    media(("photo", "u"), ("photo", "")),
                ),
                (2, at(0), "", None, media(("photo", None), ("video", "w"))),
            ]
            * 2
        },
        [(1, "extended_media", 1, "u"), (1, "media", 0, "u"), (1, "media", 1, "")],
    ),
    "derive_image_paths": (
        {
            "tracked_keywords": KEYWORDS,
            "statuses": [
                status(
                    1,
                    0,
                    "cafe",
                    "HTTP://a//p/",
                    "https://b:1/p#top",
                    "http://a?q=%20",
                    "http:///p",
                )
            ],
        },
        [
            ("cafe", "HTTP://a//p/", "/images/cafe/p", 2),
            ("cafe", "https://b:1/p#top", "/images/cafe/p", 2),
            ("cafe", "http://a?q=%20", "/images/cafe/?q=%20", 1),
            ("cafe", "http:///p", None, None),
        ],
    ),
    "most_shared_photos": (
        {
            "tracked_keywords": KEYWORDS,
            "statuses": [
                *[status(1, 0, "cafe", *"zcc")] * 2,
                status(2, 0, "cafe", *"zab"),
                status(3, 0, "cafe"),
            ],
        },
        [("cafe", 1, "z", 2, 1.0), ("cafe", 2, "a", 1, 0.5), ("cafe", 3, "b", 1, 0.5)],
    ),
    "stream_cluster_drift": (
        {
            "batch_clusters": CLUSTERS,
            "feature_events": [
                *[event("tie", "cat", -99, 5)] * 2,
                event("e", "cat", 5, -1),
                event("f", "dog", 5),
            ],
        },
        [("cat", 2, 2, descriptor(2), 2.0, 3.0)]
        + [
            (keyword, number, 0, None, None, None)
            for keyword, number in [("cat", 5), ("cat", 7), ("owl", 1)]
        ],
    ),
    "stream_resume_speed_state": (
        {
            "speed_writes": [
                make_speed_write_row("cat", 0, 1, 1, [0], [5], "held"),
                make_speed_write_row("cat", 1, 1, 1, [10], [19], "beaten"),
                make_speed_write_row("cat", 2, 1, 0, [5], [5], "outdated"),
            ],
            "feature_events": [
                event("tie", "cat", 0, 5),
                event("a later", "cat", 3, 9),
                event("c early", "cat", 2, 9),
                event("b early", "cat", 2, 11),
            ],
        },
        [
            ("cat", 0, version(1), "held", 5.0, False),
            ("cat", 1, version(1), "b early", 1.0, True),
        ],
    ),
    "stream_snapshot_feed": (
        IMAGE_AND_CLUSTER_TABLES
        | {"speed_writes": [make_speed_write_row("cat", 0, 1, 0, [], [], "a")]},
        [
            ("cat", version(1), 0, descriptor(0), "a", 0.0, True),
            ("cat", version(1), 1, descriptor(10), "y", 2.0, True),
            ("cat", version(1), 2, descriptor(10), "lost", 6.0, True),
            ("owl", version(1), 0, descriptor(3), None, None, True),
        ],
    ),
    "replay_serving_history": (
        IMAGE_AND_CLUSTER_TABLES
        | {
            "feature_events": [
                event("too early", "cat", 0.5, 10),
                event("tie", "cat", 1, 12),
                event("e", "cat", 2, 9),
            ],
            "image_cells": [
                cell("e", "image_path", 3, "/B"),
                cell("e", "image_path", 3, "/a"),
            ],
            "image_files": [("/a", at(9), b"")],
            "image_requests": [
                *(
                    (request_id, at(hours), "cat", 1)
                    for request_id, hours in enumerate([-1, 0.5, 1, 2, 3])
                ),
                (5, at(1), "cat", None),
            ],
        },
        [
            (0, 404, None, None, None, None),
            (1, 404, version(0), None, None, None),
            (2, 404, version(1), "y", "/y", None),
            (3, 404, version(1), "e", None, None),
            (
                4,
                200,
                version(1),
                "e",
                "/a",
                "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
            ),
            (5, 400, version(1), None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")
    jobs = discover_jobs()

    def run_example(name: str) -> None:
        tables, expected = EXAMPLES[name]
        result_df = jobs[name](spark, append_rows(root / name, **tables))
        assert_same_rows([row.values() for row in collect_dicts(result_df)], expected)

    with started_ahead(request, run_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(request, outcomes, name):
    outcomes[request.node.name].result()
