"""Parse and format points as text: numbers separated by single spaces, optionally followed by ``;tag``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.vectors import all_finite

# The tag that marks an empty cluster in a centroid file.
EMPTY_CLUSTER_TAG = "fixup"


def remove_non_printable(line: Column | str) -> Column:
    """Remove characters outside ASCII 32-126, which also strips UTF-16 padding."""
    return F.regexp_replace(line, "[^ -~]+", "")


def parse_point(printable_line: Column | str) -> Column:
    """Parse the coordinates before the first ';', returning null unless all are finite decimal numbers."""
    coordinates = F.trim(F.substring_index(printable_line, ";", 1))
    point = F.split(coordinates, " ").try_cast("array<double>")
    # The regex rejects formats that the cast would accept: hexadecimal and suffixes such as '1d'.
    return F.when(all_finite(point) & ~coordinates.rlike("[^0-9eE+. -]"), point)


def parse_tag(printable_line: Column | str) -> Column:
    """Extract the second ';'-delimited field, or null if the line has no ';'."""
    return F.get(F.split(printable_line, ";", 3), 1)


def format_point(point: Column, tag: Column | None = None) -> Column:
    """Format a point as a line that round-trips through ``parse_point`` without losing precision."""
    coordinates = F.array_join(point.cast("array<string>"), " ")
    return (
        coordinates
        if tag is None
        else F.concat(coordinates, F.lit(";"), tag.cast("string"))
    )
