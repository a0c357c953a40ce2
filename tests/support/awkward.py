"""Synthetic versions of all input tables, with many ties, duplicates, nulls and malformed values.

All text, URLs and corrupt files here are synthetic test data.
"""

import random
from math import inf, nan

from tests.support.building import (
    append_rows,
    at,
    descriptor,
    encoded,
    packed,
    png,
    version,
)

HOT_KEYWORD = "busy"
KEYWORDS = [
    HOT_KEYWORD,
    "a",
    "a1",
    "Word",
    "word",
    "größe",
    "ねこ",
    "",
    "two words",
    "a/b=%c",
    "k" * 300,
]
HOUR_OFFSETS = [-0.25, 0, 0.25, 0.5, 1, 10, 20, 23.9, 24, 50]
INDEXES = [-1, 0, 0, 1, 2, 11]
VALID_FEATURES = encoded(descriptor(1, 2))
INVALID_FEATURES = [
    None,
    "",
    "not base64!",
    VALID_FEATURES[:-1],
    VALID_FEATURES[:-4],
    VALID_FEATURES[:-2] + "==",
    VALID_FEATURES + "\n",
    VALID_FEATURES[:700] + " " + VALID_FEATURES[701:],
    VALID_FEATURES[:700] + "\r\n\r\n" + VALID_FEATURES[700:],
    VALID_FEATURES[:700] + "-" + VALID_FEATURES[701:],
    VALID_FEATURES[:700] + "=" + VALID_FEATURES[701:],
    VALID_FEATURES[:700] + "é" + VALID_FEATURES[702:],
    "====",
    encoded([1.0]),
    encoded([1.0, nan]),
    encoded(descriptor(nan)),
    encoded([*descriptor()[:-1], -inf]),
]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    descriptor(nan),
    descriptor(inf),
    [None, *descriptor()[1:]],
]
URLS = [
    *(f"http://pics.example/{number}.png" for number in range(14)),
    "HTTPS://other.example:8080/1.png",
    "http://pics.example//deep///2.png?size=large#top",
    "http://pics.example/dir/",
    "http://pics.example",
    "http://pics.example?only=query",
    "http://pics.example/caf%C3%A9 +é.png",
    "http://pics.example/../up.png",
    "http:///no-host.png",
    "pics.example/no-scheme.png",
    "",
]
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        ";",
        "x y",
        "1",
        "1 2 3",
        "1  2",
        "1,5 2",
        "1d 2",
        "0x1p1 2",
        "NaN 1",
        "1 Infinity",
        "1e999 1",
    ),
    *(
        ". 1",
        "1e 2",
        "+-1 2",
        "5. .5",
        "+1E1 -2e-1",
        " 1 2 ; tag ;more",
        "\ufeff1\x00 2\t;\r",
        "1\t2",
        "١ ٢",
    ),
]


def write_edge_case_tables(folder, seed: int = 0, num_files: int = 2) -> str:
    """Write each table in random order across several files, so streams receive late and duplicate rows."""
    rng = random.Random(seed)
    for name, rows in _RowGenerator(rng).tables().items():
        rng.shuffle(rows)
        for file_index in range(num_files):
            append_rows(folder, **{name: rows[file_index::num_files]})
    return str(folder)


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.ids = [f"{rng.choice('aZé')}{number:03}" for number in range(170)]
        self.paths = [
            f"/images/{rng.choice(KEYWORDS[:5] + [HOT_KEYWORD] * 8)}/{number}.png"
            for number in range(60)
        ]

    def tables(self) -> dict[str, list[tuple]]:
        rng = self.rng
        stored_paths = [
            *self.paths[5:],
            "/images/loose.png",
            "/elsewhere/a/1.png",
            "/images//1.png",
        ]
        return {
            "tracked_keywords": [(keyword,) for keyword in [*KEYWORDS, "unheard"]],
            "statuses": self.repeated([self.status(number) for number in range(90)]),
            "remote_media": [
                (
                    url,
                    self.maybe(rng.choice([200] * 8 + [404])),
                    self.maybe(self.picture()),
                )
                for url in URLS[1:]
            ],
            "image_files": [(path, at(0), self.picture()) for path in stored_paths],
            "images": self.images(),
            "image_cells": self.repeated([self.cell() for _ in range(150)]),
            "feature_events": self.repeated(
                [self.event(number) for number in range(130)]
            ),
            "batch_clusters": self.clusters(),
            "speed_writes": self.repeated(self.speed_writes()),
            "image_requests": [
                (
                    number,
                    at(HOUR_OFFSETS[number % 10]),
                    self.maybe(self.keyword()),
                    self.maybe(rng.choice(INDEXES)),
                )
                for number in range(120)
            ],
            "point_lines": self.point_lines(),
            "centroid_lines": self.centroid_lines(),
            "embeddings": [(number, *self.embedding()) for number in range(110)],
            "photo_files": [(path, at(0), self.picture()) for path in stored_paths],
        }

    def maybe(self, value):
        return value if self.rng.random() < 0.9 else None

    def repeated(self, rows: list) -> list:
        return rows + self.rng.sample(rows, len(rows) // 5)

    def keyword(self) -> str:
        return HOT_KEYWORD if self.rng.random() < 0.4 else self.rng.choice(KEYWORDS)

    def vector(self) -> list[float]:
        return descriptor(*(self.rng.choice([0, -0.0, 1, 2, 3, 7]) for _ in range(3)))

    def moment(self):
        return at(self.rng.choice(HOUR_OFFSETS))

    def picture(self) -> bytes:
        rng = self.rng
        width = rng.randint(1, 7)
        height = rng.randint(1, 7)
        channels = rng.choice([1, 3, 4])
        pixels = [
            [
                [rng.choice([0, 63, 64, 128, 255]) for _ in range(channels)]
                for _ in range(width)
            ]
        ] * height
        content = png(pixels, [rng.randrange(5) for _ in range(height)])
        return rng.choice([content] * 12 + [b"", b"<html>", content[:-13]])

    def status(self, status_id: int) -> tuple:
        rng = self.rng
        templates = ["{}", "#{}", "{}_fan", "{}ish", "{}\u0301x", "🙂{}…"]
        words = [
            rng.choice(templates).format(rng.choice([str, str.title])(self.keyword()))
            for _ in range(3)
        ]

        def generate_media():
            media_types = rng.choices(
                ["photo"] * 5 + ["Photo", "video", None], k=rng.randrange(3)
            )
            return self.maybe(
                [
                    self.maybe({"type": t, "url": self.maybe(rng.choice(URLS))})
                    for t in media_types
                ]
            )

        return (
            status_id,
            self.moment(),
            self.maybe(" ".join(words)),
            generate_media(),
            generate_media(),
        )

    def images(self) -> list[tuple]:
        features = INVALID_FEATURES + [encoded(self.vector()) for _ in self.ids]
        rows = [
            (
                image_id,
                self.maybe(self.keyword()),
                self.maybe(self.rng.choice(self.paths)),
                text,
                self.moment(),
            )
            for image_id, text in zip(self.ids[:150], features)
        ]
        edge_cases = {
            "alike": [0.1] * 30,
            "pair": [0.1, 0.7, 0.7],
            "single": [1 - 2**-53],
            "no batch": [1, 2, 3, 4],
        }
        for keyword, values in edge_cases.items():
            rows += [
                (f"{keyword}{n}", keyword, None, encoded(descriptor(x)), at(0))
                for n, x in enumerate(values)
            ]
        return [*rows, ("blank", "featureless", None, None, at(0))]

    def cell(self) -> tuple:
        rng = self.rng
        values = {
            "id": "any",
            "note": "any",
            "keyword": self.keyword(),
            "image_path": rng.choice(self.paths),
            "features": rng.choice(
                [encoded(self.vector())] * 3 + [rng.choice(INVALID_FEATURES)]
            ),
        }
        row_key = rng.choice(self.ids[140:160] + [f"e{n}" for n in range(6)])
        qualifier = rng.choice(list(values))
        return (
            row_key,
            rng.choice(["data"] * 9 + ["meta"]),
            qualifier,
            self.moment(),
            self.maybe(values[qualifier]),
        )

    def event(self, number: int) -> tuple:
        vector = (
            self.rng.choice(INVALID_VECTORS)
            if self.rng.random() < 0.1
            else self.vector()
        )
        return (
            f"e{number}",
            self.maybe(self.rng.choice([self.keyword()] * 9 + ["no batch"])),
            vector,
            self.moment(),
        )

    def clusters(self) -> list[tuple]:
        rng = self.rng
        return [
            (keyword, cluster_id, version(hours), packed(centre), rng.choice(self.ids))
            for keyword in [
                *KEYWORDS,
                "alike",
                "pair",
                "single",
                "featureless",
                "batch only",
            ]
            for hours in rng.sample(
                [-9, 0, 1, 20], 3 if keyword == HOT_KEYWORD else rng.randint(1, 3)
            )
            for cluster_id in rng.choice(
                [[1, 2, 3]] * 3 + [[2], [1, 3], [2, 3, 7], [1, 2, 3, 4, 5, 6]]
            )
            for centre in [
                rng.choice([self.vector()] * 4 + [descriptor(1, 1), descriptor(90)])
            ]
        ]

    def speed_writes(self) -> list[tuple]:
        rng = self.rng
        return [
            (
                keyword,
                index,
                at(hours),
                version(rng.choice([-9, 0, 20])),
                *vectors,
                rng.choice(self.ids),
            )
            for keyword in [*KEYWORDS[:-2], "speed only"]
            for index in rng.choice([[0, 1, 2], [0, 1, 2, 11], [1]])
            for hours in rng.sample(range(5), rng.randint(1, 3))
            for vectors in [(encoded(self.vector()), encoded(self.vector()))]
        ]

    def point_lines(self) -> list[tuple]:
        def generate_lines(count: int) -> list[str]:
            return [
                f"{self.rng.randrange(-9, 9)} {self.rng.randrange(40) / 4};{count}"
                for _ in range(count)
            ]

        files = {
            "large": generate_lines(80) + EDGE_CASE_LINES,
            "Large": generate_lines(9),
            "ünmarked/x": generate_lines(12),
            "broken centres": EDGE_CASE_LINES[:3] + generate_lines(12),
            "far": generate_lines(12),
            "many": generate_lines(5),
            "alike": ["0.1 0.3"] * 7,
            "pair": ["0.1 0.3", "0.7 0.3", "0.7 0.3", "0.7 0.3"],
            "no points": ["x y"],
        }
        return [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def centroid_lines(self) -> list[tuple]:
        files = {
            "large": ["0 0;fix\x00up", "1.5 2\t;3 4", "1.5 2;"],
            "ünmarked/x": ["1 1", "2 2;"],
            "broken centres": ["1;", "NaN NaN;fixup"],
            "far": ["0 0;", "9000 0;", "0 9000;fixup;"],
            "many": ["0 0;", "x;", "1 1;", "2 2;", "3 3;"],
            "alike": ["5 5;", "6 6;", "7 7;"],
            "pair": ["5 5;"],
            "no points": ["1 1;"],
            "no point file": ["1 1;", "0 0;fixup"],
        }
        return [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def embedding(self) -> tuple:
        rng = self.rng
        label = rng.choice([0, 0, 0, 1, 2, -3])
        vector = [rng.choice([-0.0, 0.1, 0.5, -2.7]) for _ in range(abs(label) + 2)]
        invalid_vectors = [vector[1:], None, [], [nan, 1.0], [None, 1.0], [inf, 1.0]]
        return rng.choice([vector] * 20 + invalid_vectors), self.maybe(label)
