"""Decode images in the JVM, directly from a binary column.

Spark's image source uses the same decoders but reads only files, so they are called through a small Java UDF.
A file of a few kilobytes can decode to a billion pixels, so images are decoded in *strips* of bounded size.
Most images fit in one strip.
"""

import io
import struct
import threading
import zipfile
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.folders import create_file_atomically
from vitrine.session import new_temp_path, strip_pixels

UDF_NAME = "vitrine_pixels"
# Header layout: the strip count, which only Spark reads, followed by the integer fields of ``Strip``.
HEADER_FORMAT = ">4x5I"

_compile_lock = threading.Lock()


class Strip(NamedTuple):
    """A region of a ``width`` by ``height`` image, stored as rows of ``columns`` RGB pixels."""

    width: int
    height: int
    left: int
    top: int
    columns: int
    rgb: pa.Buffer

    @classmethod
    def of(cls, buffer: pa.Buffer) -> "Strip":
        return cls(
            *struct.unpack_from(HEADER_FORMAT, buffer),
            buffer[struct.calcsize(HEADER_FORMAT) :],
        )


def explode_pixel_strips(df: DataFrame, should_decode: Column) -> DataFrame:
    """Explode each row into one row per strip of its ``content``, in order and without a shuffle.

    ``_pixels`` is the serialised ``Strip``, or null if ``should_decode`` is not true or decoding fails at or before
    that strip. Only the row flagged ``_is_last`` keeps ``content``. The decoders cannot resume, so each strip rereads
    the file from the start.
    """
    _register(df.sparkSession)
    strip_size = F.lit(strip_pixels(df.sparkSession))
    strip_index = F.col("_strip")
    first_strip, later_strip = (
        F.call_function(UDF_NAME, F.col("content"), index, strip_size)
        for index in (F.lit(0), strip_index)
    )
    num_strips = F.coalesce(
        F.conv(F.hex(F.substring("_pixels", 1, 4)), 16, 10).cast("int"), F.lit(1)
    )
    is_last = strip_index == F.col("_strips") - 1
    return (
        df.withColumn("_pixels", F.when(should_decode, first_strip))
        .withColumn("_strips", num_strips)
        .withColumn("_strip", F.expr("explode(sequence(0, _strips - 1))"))
        .withColumn(
            "_pixels", F.when(strip_index == 0, F.col("_pixels")).otherwise(later_strip)
        )
        .withColumns(
            {"_is_last": is_last, "content": F.when(is_last, F.col("content"))}
        )
        .drop("_strip", "_strips")
    )


def _register(spark: SparkSession) -> None:
    with _compile_lock:
        decoder = _compile_decoder(spark.sparkContext)
    binary_type = getattr(spark._jvm, "org.apache.spark.sql.types.DataTypes").BinaryType
    spark._jsparkSession.udf().register(UDF_NAME, decoder, binary_type)


@lru_cache(maxsize=1)
def _compile_decoder(context: SparkContext):
    """Compile the Java UDF once per application and distribute it to the executors as a JAR."""
    compiler = getattr(context._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(
        (files("vitrine.kernels") / "PixelDecoder.java").read_text(encoding="utf-8")
    )
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(class_name.replace(".", "/") + ".class", bytecode)
    spark = SparkSession.active()
    create_file_atomically(
        spark, path := f"{new_temp_path(spark)}/vitrine-pixels.jar", archive.getvalue()
    )
    context._jsc.addJar(path)
    return compiler.getClassLoader().loadClass("vitrine.PixelDecoder").newInstance()
