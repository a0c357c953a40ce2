"""Vector serialisation formats.

*Packed* is binary: the values as consecutive big-endian doubles. *Encoded* is the padded standard
Base64 of that. Vectors stay packed between stages, because Spark copies, compares and shuffles them as plain bytes.
Decoding and validation use built-in functions only; arrays are built just for output.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitrine.kernels.batches import flatten, to_list_array, to_packed_array
from vitrine.schemas import BINARY, DESCRIPTOR_LENGTH, VECTOR

DESCRIPTOR_BYTES = 8 * DESCRIPTOR_LENGTH
DESCRIPTOR_CHARACTERS = DESCRIPTOR_BYTES // 3 * 4

# A double is NaN or infinite when all eleven exponent bits, which follow the sign bit, are set.
NON_FINITE_DOUBLE = r"(?s)\A(?:.{8})*?[\x7f\xff][\xf0-\xff]"


def encode(packed: Column | str) -> Column:
    """Encode bytes as single-line Base64, regardless of the session's line-wrapping setting."""
    return F.replace(F.base64(packed), F.lit("\r\n"), F.lit(""))


def decode(encoded: Column | str) -> Column:
    """Decode strict Base64 (padded, no whitespace), returning null for invalid input."""
    packed = F.try_to_binary(encoded, F.lit("base64"))
    padding = (
        F.when(F.endswith(encoded, F.lit("==")), 2)
        .when(F.endswith(encoded, F.lit("=")), 1)
        .otherwise(0)
    )
    # Spark accepts whitespace and missing padding; detect both from the ratio of bytes to characters.
    return F.when(
        (F.octet_length(packed) + padding) / 3 == F.octet_length(encoded) / 4, packed
    )


def has_non_finite(packed: Column | str) -> Column:
    """Check whether a packed vector contains NaN or infinity. A byte prefilter skips the regex for most rows."""
    maybe_non_finite = F.contains(packed, F.lit(b"\x7f")) | F.contains(
        packed, F.lit(b"\xff")
    )
    return maybe_non_finite & F.decode(packed, "ISO-8859-1").rlike(NON_FINITE_DOUBLE)


def decode_descriptor(encoded: Column | str) -> Column:
    """Decode a descriptor to a packed vector, returning null if it is malformed, the wrong length or non-finite."""
    packed = F.try_to_binary(encoded, F.lit("base64"))
    is_valid_size = (F.octet_length(packed) == DESCRIPTOR_BYTES) & (
        F.octet_length(encoded) == DESCRIPTOR_CHARACTERS
    )
    return F.when(is_valid_size & ~has_non_finite(packed), packed)


def get_descriptor_error(encoded: Column | str, packed: Column | str) -> Column:
    """Return the validation error code for an encoded descriptor and its ``decode`` result, or null if valid."""
    num_bytes = F.octet_length(packed)
    return (
        F.when(F.isnull(encoded), "missing")
        .when(F.isnull(packed), "not_base64")
        .when(num_bytes % 8 != 0, "ragged")
        .when(num_bytes != DESCRIPTOR_BYTES, "wrong_dimension")
        .when(has_non_finite(packed), "not_finite")
    )


def fingerprint(packed: Column | str) -> Column:
    """Hash a packed vector, normalising -0.0 to 0.0 so that numerically equal vectors share a digest."""
    normalised = F.unhex(
        F.regexp_replace(F.hex(packed), r"\G((?:.{16})*?)8(0{15})", r"$1\0$2")
    )
    return F.sha2(
        F.coalesce(
            F.when(F.contains(packed, F.lit(b"\x80" + bytes(7))), normalised), packed
        ),
        256,
    )


@F.arrow_udf(BINARY)
def pack(vectors: pa.Array) -> pa.Array:
    """Pack a numeric array into binary, widening its values losslessly to doubles."""
    return pc.if_else(vectors.is_valid(), to_packed_array(*flatten(vectors)), None)


@F.arrow_udf(VECTOR)
def unpack(packed: pa.Array) -> pa.Array:
    """Unpack a vector into a bit-identical array of doubles."""
    return to_list_array(*flatten(packed), nulls=packed.is_null())


@F.arrow_udf(ArrayType(VECTOR))
def unpack_each(lists: pa.Array) -> pa.Array:
    """Unpack an array of packed vectors into an array of arrays, preserving nulls."""
    packed = lists.flatten()
    vectors = to_list_array(*flatten(packed), nulls=packed.is_null())
    return pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), vectors, mask=lists.is_null()
    )
