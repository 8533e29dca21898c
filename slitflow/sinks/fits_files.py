"""One FITS file per spectrum, written by the executors.

Each task encodes its spectra with NumPy and writes them through a PyArrow
filesystem (local, HDFS, S3 and others, picked from the folder URI). A file
is first written under a name unique to the task attempt and then moved to
its final name, so a retried or speculative task leaves exactly one complete
file per spectrum.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slitflow.functions import fits
from slitflow.operators.frames import ship_code, frame_products

EXPORT_SCHEMA = T.StructType([
    T.StructField("night", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

SUFFIX = "_spectrum.fits"


def spectrum_file_name(night: str, tag: str) -> str:
    base = tag[:-len(".fits")] if tag.endswith(".fits") else tag
    return f"{night}/{base}{SUFFIX}"


def export_spectrum_files(arrays: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode each spectrum as a FITS file; write it under ``folder`` when given.

    Returns night, tag, file_name (relative to the folder) and content.
    """
    ship_code()

    def encode(batches):
        from pyarrow import fs as pafs

        filesystem, root = (pafs.FileSystem.from_uri(folder) if folder else (None, None))
        for pdf in batches:
            names = [spectrum_file_name(n, t) for n, t in zip(pdf["night"], pdf["tag"])]
            contents = [fits.encode_spectrum(f, o) for f, o in zip(pdf["flux"], pdf["target"])]
            if filesystem is not None:
                for name, content in zip(names, contents):
                    final = f"{root.rstrip('/')}/{name}"
                    directory = final.rsplit("/", 1)[0]
                    filesystem.create_dir(directory, recursive=True)
                    temp = f"{directory}/.{uuid.uuid4().hex}.tmp"
                    with filesystem.open_output_stream(temp) as out:
                        out.write(content)
                    filesystem.move(temp, final)
            yield pd.DataFrame({"night": pdf["night"], "tag": pdf["tag"],
                                "file_name": names, "content": contents})

    return arrays.select("night", "tag", "target", "flux").mapInPandas(encode, EXPORT_SCHEMA)


def read_spectrum_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load exported spectrum files back into long spectra rows."""
    files = (spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*/*{SUFFIX}")
             .select("path", "content"))
    decoded = frame_products(files, {"cards", "pixels"}, min_axes=1)
    name = F.substring_index("path", "/", -1)
    night = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    tag = F.concat(F.expr(f"substring(substring_index(path, '/', -1), 1, "
                          f"length(substring_index(path, '/', -1)) - {len(SUFFIX)})"), F.lit(".fits"))
    obj = F.try_element_at(F.filter("cards", lambda c: c["keyword"] == "OBJECT"), F.lit(1))["value"]
    # A plus sign in an encoded name stands for itself.
    encoded = F.exists("cards", lambda c: (c["keyword"] == fits.ENCODED_CARD) & (c["value"] == "OBJECT"))
    obj = F.when(encoded, F.url_decode(F.replace(obj, F.lit("+"), F.lit("%2B")))).otherwise(obj)
    return (decoded.where(F.col("valid") & name.endswith(SUFFIX))
            .select(night.alias("night"), tag.alias("tag"), obj.alias("target"),
                    F.posexplode("pixels").alias("bin", "flux"))
            .select("night", "tag", "target", F.col("bin").cast("int").alias("bin"), "flux"))
