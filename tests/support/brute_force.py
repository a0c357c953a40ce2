"""Reference implementations that compute expected job output row by row in plain Python, without library logic."""

import base64
import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tests.support.building import predict_filter_byte
from vitrine.schemas import TABLE_SCHEMAS

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def squared(a, b) -> float:
    return float(np.square(np.subtract(a, b)).sum())


def mean(vectors) -> tuple:
    """Compute the mean with exact arithmetic, so points can be reliably compared to it for equality."""
    columns = (Counter(column) for column in zip(*vectors))
    return tuple(
        float(sum(Fraction(x) * n for x, n in column.items()) / len(vectors))
        for column in columns
    )


def nearest(vector, centres: dict):
    return min(
        centres,
        key=lambda cluster_id: (squared(vector, centres[cluster_id]), cluster_id),
    )


def assign_to_centres(points: dict, centres: dict) -> dict:
    members = defaultdict(list)
    for point_id, vector in points.items():
        members[nearest(vector, centres)].append(point_id)
    return members


def draw(points: dict, centres, quantile: float):
    """Select a point, weighted by squared distance. Return its ID and the total weight, or None if the total is 0."""
    ids = sorted(points)
    cum_weights = list(
        accumulate(min(squared(points[i], centre) for centre in centres) for i in ids)
    )
    total = cum_weights[-1]
    return (
        next(
            (i, total)
            for i, weight in zip(ids, cum_weights)
            if weight >= quantile * total
        )
        if total
        else None
    )


def run_until_converged(points: dict, centres: dict, slots) -> tuple[dict, dict]:
    """Run k-means to convergence, reseeding empty clusters. Return the centres and the last iteration's members."""
    while True:
        members = assign_to_centres(points, centres)
        new_centres = {
            cluster_id: mean([points[i] for i in ids])
            for cluster_id, ids in members.items()
        }
        converged = all(
            math.dist(new_centres[cluster_id], centres[cluster_id]) < 0.001
            for cluster_id in new_centres
        )
        for cluster_id in sorted(set(slots) - set(new_centres)):
            if sample := draw(points, new_centres.values(), 0.37):
                new_centres[cluster_id], converged = points[sample[0]], False
        centres = slots = new_centres
        if converged:
            return centres, members


def parse_descriptor(text: str | None) -> tuple | None:
    if text is None or not re.fullmatch(r"[A-Za-z0-9+/]{1536}", text):
        return None
    values = struct.unpack(">144d", base64.b64decode(text))
    return values if all(map(math.isfinite, values)) else None


def strip_non_printable(line: str) -> str:
    return "".join(character for character in line if 32 <= ord(character) <= 126)


def parse_point_line(line: str) -> tuple | None:
    match = re.fullmatch(
        f"({NUMBER}) ({NUMBER})", strip_non_printable(line).split(";")[0].strip()
    )
    point = match and tuple(map(float, match.groups()))
    return point if point and all(map(math.isfinite, point)) else None


def read_png(content: bytes | None) -> list | None:
    """Decode a PNG into pixel rows. Return None for truncated or non-PNG data; other corruption is not checked."""
    if (
        not content
        or not content.startswith(b"\x89PNG\r\n\x1a\n")
        or content[-8:-4] != b"IEND"
    ):
        return None
    width, height, _, colour_type = struct.unpack_from(">IIBB", content, 16)
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    offset = 8
    compressed = b""
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    data = iter(zlib.decompress(compressed))
    prev_row = [0] * (width + 1) * channels
    rows = []
    for _ in range(height):
        row_filter, row = next(data), [0] * channels
        for i in range(width * channels):
            row.append(
                (
                    next(data)
                    + predict_filter_byte(
                        row_filter, row[i], prev_row[i + channels], prev_row[i]
                    )
                )
                % 256
            )
        rows.append(
            [row[i : i + channels] for i in range(channels, len(row), channels)]
        )
        prev_row = row
    return rows


def colour_descriptor(content: bytes | None) -> tuple | None:
    if (rows := read_png(content)) is None:
        return None
    bin_counts, block_counts = Counter(), Counter()
    for y, row in enumerate(rows):
        for x, pixel in enumerate(row):
            red, green, blue = (pixel * 3)[:3]
            block = 3 * (3 * y // len(rows)) + 3 * x // len(row)
            block_counts[block] += 1
            bin_counts[
                16 * block + 8 * (red // 128) + 2 * (green // 64) + blue // 128
            ] += 1
    return tuple(
        float(7 * bin_counts[i] // max(block_counts[i // 16], 1)) for i in range(144)
    )


def grouped(triples) -> dict[object, dict]:
    """Group (key, id, value) triples into {key: {id: value}}, skipping null keys and values."""
    groups = defaultdict(dict)
    for key, item_id, value in triples:
        if key is not None and value is not None:
            groups[key][item_id] = value
    return dict(groups)


class InMemoryTables:
    """A directory of Parquet tables, each read fully into memory on access."""

    def __init__(self, folder: str):
        self.folder = folder
        self.database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            self.database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def query(self, sql: str) -> pa.Table:
        return self.database.cursor().sql(sql).to_arrow_table()

    def rows(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.query(f"FROM {name}").to_pylist()]

    @cached_property
    def vectors(self) -> dict:
        return {
            image_id: parse_descriptor(features)
            for image_id, _, _, features, _ in self.rows("images")
        }

    @cached_property
    def images(self) -> dict:
        return grouped(
            (keyword, image_id, self.vectors[image_id])
            for image_id, keyword, *_ in self.rows("images")
        )

    @cached_property
    def events(self) -> dict:
        return grouped(
            (keyword, event_id, tuple(vector))
            for event_id, keyword, vector, _ in self.rows("feature_events")
            if vector
            and len(vector) == 144
            and None not in vector
            and all(map(math.isfinite, vector))
        )

    @cached_property
    def current_batches(self) -> list[tuple]:
        rows = sorted(self.rows("batch_clusters"), key=lambda row: (row[2], row[1]))
        latest_versions = {
            keyword: batch_version for keyword, _, batch_version, *_ in rows
        }
        return [row for row in rows if row[2] == latest_versions[row[0]]]

    @cached_property
    def centres(self) -> dict:
        return grouped(
            (row[0], row[1], struct.unpack(">144d", row[3]))
            for row in self.current_batches
        )

    @cached_property
    def points(self) -> dict:
        return grouped(
            (name, line_no, parse_point_line(line))
            for name, line_no, line in self.rows("point_lines")
        )

    @cached_property
    def file_descriptors(self) -> dict:
        return {
            path: colour_descriptor(content)
            for path, _, content in self.rows("image_files")
        }

    @cached_property
    def downloads(self) -> dict:
        return {
            url: content
            for url, code, content in self.rows("remote_media")
            if code == 200 and content is not None
        }

    @cached_property
    def matches(self) -> dict:
        """Map each tracked keyword to the timestamp and photo URLs of every matching status."""
        by_token = defaultdict(dict)
        for status_id, created_at, text, extended, media in self.rows("statuses"):
            entries = [
                entry
                for entry in (extended or []) + (media or [])
                if entry and entry["type"] == "photo"
            ]
            for token in re.findall(r"[^\W_]+", text or ""):
                by_token[token.lower()][status_id] = created_at, [
                    e["url"] for e in entries if e["url"] is not None
                ]
        return {
            keyword: list(by_token[keyword.lower()].values())
            for (keyword,) in self.rows("tracked_keywords")
        }

    def photos(self, keyword: str) -> set[str]:
        return {url for _, urls in self.matches[keyword] for url in urls}

    def latest_cells(self, qualifier: str) -> dict:
        """Map each row key to the timestamp and value of its latest non-null cell for the qualifier."""
        cells = [
            row
            for row in self.rows("image_cells")
            if row[1:3] == ("data", qualifier) and row[4] is not None
        ]
        return {
            row_key: (written_at, value)
            for row_key, _, _, written_at, value in sorted(cells)
        }

    def batched_keywords(self):
        return (
            (key, self.images[key], dict(centres))
            for key, centres in self.centres.items()
            if key in self.images
        )


def extend_centres(tables: InMemoryTables):
    for keyword, points, centres in tables.batched_keywords():
        while len(centres) < 5 and (sample := draw(points, centres.values(), 0.37)):
            centres[max(centres) + 1] = points[sample[0]]
            yield keyword, max(centres), sample[0], points[sample[0]], sample[1]


def repair_empty_clusters(tables: InMemoryTables):
    for keyword, points, centres in tables.batched_keywords():
        active_centres = {
            cluster_id: centres[cluster_id]
            for cluster_id in assign_to_centres(points, centres)
        }
        yield from (
            (keyword, cluster_id, centre, None)
            for cluster_id, centre in active_centres.items()
        )
        for cluster_id in sorted({1, 2, 3} - set(active_centres)):
            if sample := draw(points, active_centres.values(), 0.37):
                active_centres[cluster_id] = points[sample[0]]
                yield keyword, cluster_id, active_centres[cluster_id], sample[0]


def seed_and_allocate_point_files(tables: InMemoryTables):
    for name, points in tables.points.items():
        seeds = [min(points)]
        for quantile in (0.37, 0.73):
            if sample := draw(points, [points[line] for line in seeds], quantile):
                seeds.append(sample[0])
        centres = {index: points[line] for index, line in enumerate(seeds)}
        yield from (
            (name, line, *point, nearest(point, centres), line in seeds)
            for line, point in points.items()
        )


def repair_centroid_files(tables: InMemoryTables):
    for name, lines in grouped(sorted(tables.rows("centroid_lines"))).items():
        candidates = [
            line
            for line in lines.values()
            if ";" in line and not strip_non_printable(line).endswith(";fixup")
        ]
        centres = [
            (parse_point_line(line), None)
            for line in candidates
            if parse_point_line(line)
        ]
        if points := tables.points.get(name):
            centres = centres or [(points[min(points)], min(points))]
            while len(centres) < 3 and (
                sample := draw(points, [centre for centre, _ in centres], 0.37)
            ):
                centres.append((points[sample[0]], sample[0]))
        yield from (
            (name, index, *centre, line) for index, (centre, line) in enumerate(centres)
        )


def resume_point_file_clustering(tables: InMemoryTables):
    centres_by_file = grouped(
        (name, line_no, parse_point_line(line))
        for name, line_no, line in tables.rows("centroid_lines")
        if line_no <= 3
        and name in tables.points
        and not strip_non_printable(line).endswith(";fixup")
    )
    for name, initial_centres in centres_by_file.items():
        centres, members = run_until_converged(
            tables.points[name], initial_centres, [1, 2, 3]
        )
        yield from (
            (name, cluster_id, *centre, len(members[cluster_id]))
            for cluster_id, centre in centres.items()
        )


def incremental_centre_updates(tables: InMemoryTables):
    days = {
        event_id: emitted_at.timestamp() // 86400
        for event_id, *_, emitted_at in tables.rows("feature_events")
    }
    for keyword, seeds in tables.centres.items():
        events = tables.events.get(keyword, {})
        vectors_by_cluster = {cluster_id: [seed] for cluster_id, seed in seeds.items()}
        for day in sorted({days[event_id] for event_id in events}):
            centres = {
                cluster_id: mean(vectors)
                for cluster_id, vectors in vectors_by_cluster.items()
            }
            for vector in (
                vector for event_id, vector in events.items() if days[event_id] == day
            ):
                vectors_by_cluster[nearest(vector, centres)].append(vector)
        for cluster_id, vectors in vectors_by_cluster.items():
            yield keyword, cluster_id, len(vectors) - 1, mean(vectors), math.dist(
                mean(vectors), seeds[cluster_id]
            )


def scan_image_files(tables: InMemoryTables):
    for path, _, content in tables.rows("image_files"):
        rows = read_png(content)
        shape = (
            (len(rows[0]), len(rows), len(rows[0][0])) if rows else (None, None, None)
        )
        yield path, len(content), hashlib.sha256(
            content
        ).hexdigest(), rows is not None, *shape


def extract_colour_descriptors(tables: InMemoryTables):
    return [
        (path, vector) for path, vector in tables.file_descriptors.items() if vector
    ]


def backfill_missing_features(tables: InMemoryTables):
    for image_id, _, path, *_ in tables.rows("images"):
        if tables.vectors[image_id] is None:
            vector = tables.file_descriptors.get(path)
            failure_reason = (
                "undecodable" if path in tables.file_descriptors else "no_file"
            )
            yield image_id, "filled" if vector else failure_reason, vector


def ingest_funnel(tables: InMemoryTables):
    for keyword, statuses in tables.matches.items():
        counts, urls = [len(urls) for _, urls in statuses], tables.photos(keyword)
        contents = [tables.downloads[url] for url in urls if url in tables.downloads]
        num_decodable = sum(read_png(content) is not None for content in contents)
        yield keyword, len(counts), sum(map(bool, counts)), sum(counts), len(urls), len(
            contents
        ), num_decodable


def stream_describe_downloads(tables: InMemoryTables):
    for image_id, (_, path) in tables.latest_cells("image_path").items():
        if vector := tables.file_descriptors.get(path):
            yield image_id, path, vector
