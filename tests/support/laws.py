"""Invariant checks for jobs whose results depend on random initialisation, sampling or approximation."""

import hashlib
import math
import re
import uuid
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.support.brute_force import (
    InMemoryTables,
    colour_descriptor,
    grouped,
    assign_to_centres,
    nearest,
    parse_descriptor,
    run_until_converged,
    squared,
)


def close(expected):
    return pytest.approx(expected, rel=1e-9, abs=1e-9)


def group_rows_by(rows: list[dict], key: str, name: str) -> dict:
    groups = grouped((row[key], row[name], row) for row in rows)
    assert sum(map(len, groups.values())) == len(rows)
    return groups


def compute_kmeans_cost(points: dict, centres) -> float:
    return sum(
        min(squared(vector, centre) for centre in centres) for vector in points.values()
    )


def compute_cluster_means(points: dict, members: dict) -> dict:
    return {
        cluster_id: np.mean([points[i] for i in ids], axis=0)
        for cluster_id, ids in members.items()
    }


def assert_nearest(point_id, points: dict, centre) -> None:
    assert squared(points[point_id], centre) == close(
        min(squared(vector, centre) for vector in points.values())
    )


def assert_converged(points: dict, centres: dict, k: int, first: int = 1) -> dict:
    """Assert there are min(k, distinct points) centres, each at its cluster's mean. Return member ids by cluster."""
    assert sorted(centres) == list(
        range(first, first + min(k, len(set(points.values()))))
    )
    members = assign_to_centres(points, centres)
    assert set(members) == set(centres)
    assert all(
        math.dist(mean, centres[cluster_id]) < 0.001
        for cluster_id, mean in compute_cluster_means(points, members).items()
    )
    return members


def assert_clustering(
    rows,
    groups: dict,
    key="keyword",
    size="image_count",
    representative="nearest_point",
) -> None:
    actual = group_rows_by(rows, key, "cluster_id")
    assert set(actual) == set(groups)
    for group_key, clusters in actual.items():
        points = groups[group_key]
        members = assert_converged(
            points,
            {cluster_id: row["cluster_center"] for cluster_id, row in clusters.items()},
            3,
        )
        for cluster_id, row in clusters.items():
            assert (row["cardinality"], row[size]) == (
                len(members[cluster_id]),
                len(points),
            )
            assert_nearest(row[representative], points, row["cluster_center"])


def downloaded_images(tables: InMemoryTables, keyword: str) -> dict:
    """Return the content of each image ingested for a keyword, keyed by image id."""
    prefix = f"{len(keyword.encode())}:{keyword}:"
    urls = [
        url
        for url in tables.photos(keyword) & tables.downloads.keys()
        if re.match("(?i)https?://[^/?#]", url)
    ]
    return {
        str(
            uuid.UUID(hashlib.sha256(f"{prefix}{u}".encode()).hexdigest()[:32])
        ): tables.downloads[u]
        for u in urls
    }


def detect_complete_formats(content: bytes) -> list[str]:
    """Return the image formats whose header and trailer both match the content."""
    signatures = {
        "jpeg": (b"\xff\xd8", b"\xff\xd9"),
        "gif": (b"GIF", b"\0;"),
        "png": (b"\x89PNG", b"IEND\xaeB`\x82"),
    }
    signatures["bmp"] = b"BM" + len(content).to_bytes(4, "little"), b""
    return [
        fmt
        for fmt, (header, trailer) in signatures.items()
        if content.startswith(header) and content.endswith(trailer)
    ]


def folder_keyword(path: str) -> str | None:
    root, folder, keyword, *rest = [*path.split("/"), ""]
    return (
        keyword
        if (root, folder) == ("", "images") and keyword and len(rest) > 1
        else None
    )


def repair_gallery_tiles(rows, tables: InMemoryTables):
    valid_files = {
        path: content
        for path, _, content in tables.rows("image_files")
        if detect_complete_formats(content)
    }
    paths = {
        image_id: path
        for image_id, _, path, *_ in tables.rows("images")
        if path in valid_files
    }
    latest_writes = {
        write[:2]: write
        for write in sorted(tables.rows("speed_writes"), key=lambda write: write[2])
    }
    assert sorted((row["keyword"], row["cluster_index"]) for row in rows) == sorted(
        latest_writes
    )
    for row in rows:
        *_, centroid, _, member_id = latest_writes[row["keyword"], row["cluster_index"]]
        centre, points = parse_descriptor(centroid), tables.images.get(
            row["keyword"], {}
        )
        candidates = {i: vector for i, vector in points.items() if i in paths}
        actual = list(row.values())[2:]
        if not candidates:
            assert actual == ["unmendable", None, None, None, None]
            continue
        action, expected_id = (
            ("kept", member_id)
            if member_id in candidates
            else ("replaced", nearest(centre, candidates))
        )
        digest = hashlib.sha256(valid_files[paths[expected_id]]).hexdigest()
        assert actual == [
            action,
            expected_id,
            close(math.dist(centre, points[expected_id])),
            paths[expected_id],
            digest,
        ]


def stream_photo_representatives(rows, tables: InMemoryTables):
    photos = {
        path: (modified_at, content)
        for path, modified_at, content in tables.rows("photo_files")
        if detect_complete_formats(content)
    }
    assert sorted(row["file_path"] for row in rows) == sorted(
        filter(folder_keyword, photos)
    )
    candidates = {
        (keyword, cluster_id): [] for keyword, cluster_id, *_ in tables.current_batches
    }
    for row in rows:
        (modified_at, content), centres = photos[row["file_path"]], tables.centres.get(
            row["keyword"]
        )
        assert row["keyword"] == folder_keyword(row["file_path"])
        assert row["cluster_id"] == (centres and nearest(row["features"], centres))
        if (
            detect_complete_formats(content) == ["png"]
            and content[24] == 8
            and content[25] in (0, 2, 6)
            and not content[28]
        ):
            assert tuple(row["features"]) == colour_descriptor(content)
        if centres:
            sq_dist = squared(row["features"], centres[row["cluster_id"]])
            candidates[row["keyword"], row["cluster_id"]].append(
                (sq_dist, modified_at, row["file_path"].encode())
            )
        assert row["distance"] == (centres and close(math.sqrt(sq_dist)))
    member_paths = set()
    for keyword, cluster_id, *_, batch_member in tables.current_batches:
        batch_sq_dist = (
            squared(tables.vectors[batch_member], tables.centres[keyword][cluster_id])
            if tables.vectors.get(batch_member)
            else math.inf
        )
        member_paths |= {
            path.decode()
            for sq_dist, _, path in sorted(candidates[keyword, cluster_id])[:1]
            if sq_dist < batch_sq_dist
        }
    assert {row["file_path"] for row in rows if row["is_member"]} == member_paths


def import_photo_folder(rows, tables: InMemoryTables):
    contents = {path: content for path, _, content in tables.rows("photo_files")}
    assert sorted(row["file_path"] for row in rows) == sorted(contents)
    for row in rows:
        formats = detect_complete_formats(content := contents[row["file_path"]])
        assert row["keyword"] == folder_keyword(row["file_path"])
        assert [row["format"]] == (formats or [None])
        assert {row[column] is None for column in ("width", "height", "features")} == {
            not formats
        }
        if (
            formats == ["png"]
            and content[24] == 8
            and content[25] in (0, 2, 6)
            and not content[28]
        ):
            assert tuple(row["features"]) == colour_descriptor(content)
        centres = tables.centres.get(row["keyword"]) if formats else None
        assert row["cluster_id"] == (centres and nearest(row["features"], centres))


def batch_cluster_images(rows, tables: InMemoryTables):
    assert_clustering(rows, tables.images)
    for row in rows:
        points = tables.images[row["keyword"]]
        assert row["nearest_point"] == min(
            i for i in points if points[i] == points[row["nearest_point"]]
        )


def batch_recluster_warm_start(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "keyword", "cluster_id")
    assert set(actual) == set(tables.centres) & set(tables.images)
    for keyword, points, initial_centres in tables.batched_keywords():
        centres, members = run_until_converged(points, initial_centres, initial_centres)
        assert set(actual[keyword]) == set(centres)
        for cluster_id, row in actual[keyword].items():
            assert (row["cluster_center"], row["cardinality"]) == (
                close(centres[cluster_id]),
                len(members[cluster_id]),
            )
            assert row["nearest_distance"] == close(
                math.dist(points[row["nearest_point"]], centres[cluster_id])
            )
            assert_nearest(row["nearest_point"], points, centres[cluster_id])


def recluster_changed_keywords(rows, tables: InMemoryTables):
    merged = {}
    for column, index in (("keyword", 1), ("features", 3)):
        values = {
            row[0]: (row[4], row[index])
            for row in tables.rows("images")
            if row[index] is not None
        }
        for i, cell in tables.latest_cells(column).items():
            values[i] = (
                cell if i not in values or cell[0] >= values[i][0] else values[i]
            )
        merged[column] = {i: value for i, (_, value) in values.items()}
    updated = grouped(
        (key, i, parse_descriptor(merged["features"].get(i)))
        for i, key in merged["keyword"].items()
    )
    assert_clustering(
        rows,
        {
            key: points
            for key, points in updated.items()
            if points != tables.images.get(key)
        },
    )


def rebuild_from_image_files(rows, tables: InMemoryTables):
    files = (
        (path.split("/"), path, vector)
        for path, vector in tables.file_descriptors.items()
    )
    groups = grouped(
        (parts[2] or None, *rest)
        for parts, *rest in files
        if parts[:2] == ["", "images"] and len(parts) > 3
    )
    assert_clustering(rows, groups, representative="nearest_path")


def cluster_embeddings_by_label(rows, tables: InMemoryTables):
    valid_vectors = grouped(
        (label, vec_id, tuple(vector))
        for vec_id, vector, label in tables.rows("embeddings")
        if vector and None not in vector and all(map(math.isfinite, vector))
    )
    dimensions = {
        label: len(vectors[min(vectors)]) for label, vectors in valid_vectors.items()
    }
    groups = {
        label: {i: v for i, v in vectors.items() if len(v) == dimensions[label]}
        for label, vectors in valid_vectors.items()
    }
    assert_clustering(rows, groups, "label", "vector_count", "nearest_vec_id")
    assert all(row["dimension"] == dimensions[row["label"]] for row in rows)


def cluster_point_files(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "file_name", "cluster_index")
    assert set(actual) == set(tables.points)
    for file_name, points in tables.points.items():
        members = assert_converged(
            points,
            {index: (row["x"], row["y"]) for index, row in actual[file_name].items()},
            3,
            first=0,
        )
        for index, row in actual[file_name].items():
            assert (row["cardinality"], row["point_count"]) == (
                len(members[index]),
                len(points),
            )


def cluster_count_sweep(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "keyword", "k")
    assert set(actual) == set(tables.images)
    for keyword, points in tables.images.items():
        fits = actual[keyword]
        assert sorted(fits) == list(range(1, min(6, len(set(points.values()))) + 1))
        for k, row in fits.items():
            assert_converged(points, dict(enumerate(row["centres"], 1)), k)
            assert (row["image_count"], row["cost"]) == (
                len(points),
                close(compute_kmeans_cost(points, row["centres"])),
            )
        assert all(
            fits[k]["cost"] >= fits[next_k]["cost"]
            for k, next_k in pairwise(sorted(fits))
        )


def best_of_restarts(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "keyword", "run_no")
    assert set(actual) == set(tables.images)
    for keyword, points in tables.images.items():
        runs = actual[keyword]
        assert sorted(runs) == [1, 2, 3, 4, 5]
        for run_no, row in runs.items():
            assert_converged(points, dict(enumerate(row["centres"], 1)), 3)
            assert (row["image_count"], row["cost"]) == (
                len(points),
                close(compute_kmeans_cost(points, row["centres"])),
            )
            assert row["is_best"] == (
                run_no == min(runs, key=lambda run: (runs[run]["cost"], run))
            )


def approx_sampled_clustering(rows, tables: InMemoryTables):
    assert sorted(row["keyword"] for row in rows) == sorted(tables.images)
    for row in rows:
        points = tables.images[row["keyword"]]
        members = assign_to_centres(points, dict(enumerate(row["centres"])))
        assert (row["image_count"], row["sample_size"]) == (
            len(points),
            min(128, len(points)),
        )
        assert row["cardinalities"] == [
            len(members.get(index)) for index in range(len(row["centres"]))
        ]
        assert row["cost"] == close(compute_kmeans_cost(points, row["centres"]))
        cost_at_means = sum(
            squared(points[i], mean)
            for index, mean in compute_cluster_means(points, members).items()
            for i in members[index]
        )
        assert row["cost"] <= 1.2 * cost_at_means + 0.01
        if len(points) <= 128:
            assert_converged(points, dict(enumerate(row["centres"], 1)), 3)


def cluster_whole_collection(rows, tables: InMemoryTables):
    points = {
        i: vector for images in tables.images.values() for i, vector in images.items()
    }
    keywords = {i: keyword for keyword, images in tables.images.items() for i in images}
    members = assign_to_centres(
        points, {row["cluster_id"]: row["cluster_center"] for row in rows}
    )
    assert sorted(members) == list(
        range(1, min(16, len(set(points.values()))) + 1)
    ) and len(rows) == len(members)
    for row in rows:
        member_ids = members[row["cluster_id"]]
        assert (row["cardinality"], row["image_count"]) == (
            len(member_ids),
            len(points),
        )
        assert row["keyword_count"] == len({keywords[i] for i in member_ids})
        assert row["cost"] == close(
            sum(squared(points[i], row["cluster_center"]) for i in member_ids)
        )
        assert_nearest(row["nearest_point"], points, row["cluster_center"])
    assert (
        compute_kmeans_cost(points, compute_cluster_means(points, members).values())
        >= 0.995 * sum(row["cost"] for row in rows) - 1e-9
    )


def approx_distance_quantiles(rows, tables: InMemoryTables):
    distances_by_cluster = {
        (keyword, cluster_id): sorted(
            math.sqrt(squared(points[i], centres[cluster_id])) for i in ids
        )
        for keyword, points, centres in tables.batched_keywords()
        for cluster_id, ids in assign_to_centres(points, centres).items()
    }
    assert sorted((row["keyword"], row["cluster_id"]) for row in rows) == sorted(
        distances_by_cluster
    )
    for row in rows:
        distances = distances_by_cluster[row["keyword"], row["cluster_id"]]
        assert (
            row["cardinality"] == len(distances)
            and row["p50"] <= row["p90"] <= row["p99"]
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(distances))
            max_rank = math.ceil((quantile + 0.005) * len(distances))
            assert (
                distances[max(min_rank, 1) - 1] - 1e-9
                <= row[column]
                <= distances[max_rank - 1] + 1e-9
            )


def approx_similar_images(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "event_id", "place")
    num_within_tolerance = 0
    assert set(actual) == {
        i
        for keyword, events in tables.events.items()
        if keyword in tables.images
        for i in events
    }
    for keyword in tables.events.keys() & tables.images.keys():
        images = tables.images[keyword]
        matrix = np.array(list(images.values()))
        for event_id, vector in tables.events[keyword].items():
            exact_distances = np.sort(np.linalg.norm(matrix - vector, axis=1))[:3]
            neighbours = [
                actual[event_id][rank] for rank in range(1, len(exact_distances) + 1)
            ]
            assert (
                len(actual[event_id])
                == len({row["image_id"] for row in neighbours})
                == len(exact_distances)
            )
            assert all(a["distance"] <= b["distance"] for a, b in pairwise(neighbours))
            for row, exact_distance in zip(neighbours, exact_distances):
                assert (row["keyword"], row["distance"]) == (
                    keyword,
                    close(math.dist(vector, images[row["image_id"]])),
                )
                num_within_tolerance += row["distance"] <= 1.1 * exact_distance
    assert num_within_tolerance >= 0.9 * len(rows)


def approx_keyword_suggestions(rows, tables: InMemoryTables):
    unlabelled_ids = [
        row[0]
        for row in tables.rows("images")
        if row[1] is None and tables.vectors[row[0]]
    ]
    assert sorted(row["id"] for row in rows) == sorted(
        unlabelled_ids if tables.centres else []
    )
    centres = np.array(
        [centre for batch in tables.centres.values() for centre in batch.values()]
    )
    suggestions, num_within_tolerance = {}, 0
    for row in rows:
        vector = tables.vectors[row["id"]]
        suggestion = (row["suggested_keyword"], row["cluster_id"])
        assert suggestions.setdefault(vector, suggestion) == suggestion
        assert row["distance"] == close(
            math.dist(vector, tables.centres[suggestion[0]][suggestion[1]])
        )
        num_within_tolerance += (
            row["distance"] <= 1.1 * np.linalg.norm(centres - vector, axis=1).min()
        )
    assert num_within_tolerance >= 0.9 * len(rows)


def extract_edge_colour_descriptors(rows, tables: InMemoryTables):
    assert sorted(row["file_path"] for row in rows) == sorted(
        path for path, v in tables.file_descriptors.items() if v
    )
    for row in rows:
        assert (
            len(row["features"]) == 144
            and set(row["features"]) <= set(range(8))
            and any(row["features"])
        )


def stream_approx_distinct_photos(rows, tables: InMemoryTables):
    assert sorted(row["keyword"] for row in rows) == sorted(
        filter(tables.photos, tables.matches)
    )
    for row in rows:
        exact_count = len(tables.photos(row["keyword"]))
        assert row["distinct_photos"] >= 1 and abs(
            row["distinct_photos"] - exact_count
        ) <= max(3, exact_count / 10)
        assert row["last_seen"] == max(
            created_at for created_at, urls in tables.matches[row["keyword"]] if urls
        )


def speed_layer_end_to_end(rows, tables: InMemoryTables):
    assert sorted(row["keyword"] for row in rows) == sorted(tables.matches)
    batch_members = {
        (keyword, cluster_id): nearest_point
        for keyword, cluster_id, *_, nearest_point in tables.current_batches
    }
    for row in rows:
        added_images, centres = downloaded_images(
            tables, row["keyword"]
        ), tables.centres.get(row["keyword"], {})
        descriptors = {
            i: vector
            for i, content in added_images.items()
            if (vector := colour_descriptor(content))
        }
        assert (row["images_added"], row["images_described"]) == (
            len(added_images),
            len(descriptors),
        )
        assert row["speed_rows"] == len(centres)
        for cluster_id, member_id in zip(
            sorted(centres), row["member_ids"], strict=True
        ):
            batch_member = batch_members[row["keyword"], cluster_id]
            batch_sq_dist = (
                squared(tables.vectors[batch_member], centres[cluster_id])
                if tables.vectors.get(batch_member)
                else math.inf
            )
            assigned_ids = assign_to_centres(descriptors, centres)[cluster_id]
            if candidates := {
                i: descriptors[i]
                for i in assigned_ids
                if squared(descriptors[i], centres[cluster_id]) < batch_sq_dist
            }:
                assert_nearest(member_id, candidates, centres[cluster_id])
            else:
                assert member_id == batch_member


def batch_speed_serve_cycle(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "keyword", "cluster_index")
    paths = {i: path for i, (_, path) in tables.latest_cells("image_path").items()}
    paths |= {row[0]: row[2] for row in tables.rows("images") if row[2] is not None}
    assert set(actual) == set(tables.images)
    for keyword, points in tables.images.items():
        centres = {
            index: row["cluster_centroid"] for index, row in actual[keyword].items()
        }
        assert_converged(points, centres, 3, first=0)
        events = tables.events.get(keyword, {})
        for index, row in actual[keyword].items():
            stream_points = {
                i: events[i] for i in assign_to_centres(events, centres)[index]
            }
            member_vector = (points if row["from_snapshot"] else stream_points)[
                row["member_id"]
            ]
            min_distance = min(
                math.dist(vector, centres[index])
                for vector in [*points.values(), *stream_points.values()]
            )
            assert row["distance"] == close(min_distance) and math.dist(
                member_vector, centres[index]
            ) == close(min_distance)
            assert row["from_snapshot"] or member_vector not in points.values()
            assert (row["image_count"], row["image_path"]) == (
                len(points),
                paths.get(row["member_id"]),
            )


def cold_start_gallery(rows, tables: InMemoryTables):
    actual = group_rows_by(rows, "keyword", "cluster_index")
    contents = {
        keyword: downloaded_images(tables, keyword) for keyword in tables.matches
    }
    descriptors = grouped(
        (key, i, colour_descriptor(data))
        for key, images in contents.items()
        for i, data in images.items()
    )
    assert set(actual) == set(descriptors)
    for keyword, points in descriptors.items():
        tiles = actual[keyword]
        digests = Counter(
            (len(data), hashlib.sha256(data).hexdigest())
            for data in contents[keyword].values()
        )
        assert sorted(tiles) == list(range(min(3, len(set(points.values())))))
        assert sum(row["cardinality"] for row in tiles.values()) == len(points)
        for row in tiles.values():
            assert row["member_id"] in points and row["image_path"].startswith(
                f"/images/{keyword}"
            )
            assert (row["size_bytes"], row["sha256"]) in digests
