import base64
import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.building import (
    at,
    descriptor,
    encoded,
    create_df,
    packed,
    collect_dicts,
)
from vitrine.functions import codec, point_lines, text, times, vectors

few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)
finite_vectors = st.lists(
    st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=5
)


def apply(spark, function, values, data_type):
    df = create_df(spark, list(enumerate(values)), f"n int, value {data_type}").select(
        "n", function("value").alias("out")
    )
    return [row["out"] for row in sorted(collect_dicts(df), key=lambda row: row["n"])]


@few_examples
@given(st.lists(st.text("AAAb9+/== \n-é", max_size=12), min_size=150, max_size=150))
def test_decode_accepts_only_strict_base64(spark, texts):
    texts = [*texts, "", "====", "A===", "AA==", "AAA=", "AA=A", "AA= =", "AAAA    "]
    valid_flags = [
        len(t) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]*={0,2}", t) for t in texts
    ]
    expected = [
        base64.b64decode(t) if is_valid else None
        for t, is_valid in zip(texts, valid_flags)
    ]
    assert apply(spark, codec.decode, texts, "string") == expected


@few_examples
@given(st.lists(finite_vectors, min_size=30, max_size=30))
def test_vector_base64_and_text_round_trips_are_bit_exact(spark, points):
    def round_trip_base64(column):
        return codec.unpack(codec.decode(codec.encode(codec.pack(column))))

    def round_trip_text(column):
        return point_lines.parse_point(
            point_lines.format_point(F.col(column), F.lit(2))
        )

    points = [*points, [-0.0, 5e-324, 1.7976931348623157e308], [0.1] * 200]
    for round_trip in (round_trip_base64, round_trip_text):
        assert list(
            map(packed, apply(spark, round_trip, points, "array<double>"))
        ) == list(map(packed, points))


def test_pack_and_unpack_preserve_nulls(spark):
    assert apply(spark, codec.pack, [None, [], [1.5]], "array<float>") == [
        None,
        b"",
        packed([1.5]),
    ]
    assert apply(spark, codec.unpack, [None, None], "binary") == [None, None]
    assert apply(
        spark, codec.unpack_each, [None, [None, packed([2])]], "array<binary>"
    ) == [None, [None, [2.0]]]


def test_decode_descriptor_rejects_non_finite_value_at_any_index(spark):
    texts = [
        encoded(descriptor(*[0] * index, value))
        for index in range(144)
        for value in (math.nan, -math.inf)
    ]
    assert set(apply(spark, codec.decode_descriptor, texts, "string")) == {None}


def test_decode_descriptor_accepts_bytes_resembling_non_finite_values(spark):
    edge_cases = [
        descriptor(1 - 2**-53, 2 - 2**-52),
        descriptor(1.7976931348623157e308, -1.7976931348623157e308),
    ]
    assert apply(
        spark, codec.decode_descriptor, map(encoded, edge_cases), "string"
    ) == list(map(packed, edge_cases))


def test_fingerprints_ignore_only_the_sign_of_zero(spark):
    # This value's last byte and the following zero form the byte pattern of -0.0 at an unaligned offset.
    edge_case = 1 + 2**-45
    points = [[0.0, 1, 0.0], [-0.0, 1, -0.0], [0, -1, 0], [0, edge_case, 0]]
    digests = apply(spark, codec.fingerprint, map(packed, points), "binary")
    assert digests[0] == digests[1] and len(set(digests)) == 3


def test_vector_arithmetic(spark):
    df = create_df(
        spark,
        [([3.0, 4.0, 3.0], [0.0, 0.0, 3.0]), ([1.0], None)],
        "a array<double>, b array<double>",
    )
    result_df = df.select(
        vectors.distance("a", "b"),
        vectors.squared_distance("a", codec.pack("b")),
        vectors.divide("a", F.lit(2)),
        vectors.array_argmin("a"),
    )
    assert list(map(tuple, result_df.collect())) == [
        (5.0, 25.0, [1.5, 2.0, 1.5], 0),
        (None, None, [0.5], 0),
    ]


def test_all_finite(spark):
    values = [
        [],
        [1.0, -0.0],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, None],
    ]
    assert (
        apply(spark, vectors.all_finite, values, "array<double>")
        == [True, True] + [False] * 5
    )


def test_text_is_tokenised_before_lowercasing(spark):
    texts = ["#Word @word word_fan word1", "cafe\u0301 🙂ねこ", "İzmir", " ", None]
    expected = [["word", "fan", "word1"], ["cafe", "ねこ"], ["i\u0307zmir"], [], None]
    assert apply(spark, text.tokens, texts, "string") == expected


def test_image_paths(spark):
    paths = {
        "http://host:80//a///b.png?x=%20#top": "/images/cat/a/b.png?x=%20",
        "HTTPS://host": "/images/cat",
        "http://host?query": "/images/cat/?query",
        "http://host/folder//": "/images/cat/folder",
        "http://host/line\n": "/images/cat/line\n",
    }
    assert apply(
        spark, lambda url: text.image_path(F.lit("cat"), url), paths, "string"
    ) == list(paths.values())


def test_image_ids_avoid_delimiter_collisions(spark):
    df = create_df(
        spark, [("a", "b:c"), ("a:b", "c"), ("a", "b:c")], "keyword string, url string"
    )
    ids = [row[0] for row in df.select(text.image_id("keyword", "url")).collect()]
    assert ids[0] == ids[2] != ids[1] and len(ids[0]) == 36


@pytest.mark.parametrize(
    "function, expected",
    [
        (times.utc_hour, [at(-1), at(23)]),
        (times.utc_day, [date(2025, 3, 21), date(2025, 3, 22)]),
    ],
)
def test_calendar_functions_use_utc(spark, function, expected):
    assert apply(spark, function, [at(-0.01), at(23.9)], "timestamp") == expected
