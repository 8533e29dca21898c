"""The delivery stream ends equal to the batch job, whatever the arrival order."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from slitflow import jobs
from slitflow.sources import tables as src
from slitflow.streaming import deliveries as stream


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land_in_pieces(spark, folder, staging, n, seed):
    """Cut raw_frames into ``n`` files in a scrambled order; return their paths."""
    raw = src.read_raw_frames(spark, folder)
    part = F.pmod(F.xxhash64("path", "modification_time", F.lit(seed)), F.lit(n))
    files = []
    for i in range(n):
        out = os.path.join(staging, f"piece-{i}")
        raw.where(part == i).coalesce(1).write.parquet(out)
        files += glob.glob(os.path.join(out, "*.parquet"))
    return files


def test_stream_matches_batch_with_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out_dir = os.path.join(scratch, "tables")
    ckpt = os.path.join(scratch, "stream-ckpt")
    files = land_in_pieces(spark, sf001, os.path.join(scratch, "staging"), 3, seed=5)
    log, targets = src.read_logbook_text(spark, sf001), src.read_targets(spark, sf001)
    shutil.copy(files[0], os.path.join(landing, "d0.parquet"))
    stream.start_delivery_stream(spark, landing, log, targets, out_dir, ckpt).awaitTermination()
    first = rows_of(stream.read_stream_outcomes(spark, out_dir))
    # Stop and restart: the rest arrives later, and one piece arrives twice.
    for i, f in enumerate(files[1:] + files[:1]):
        shutil.copy(f, os.path.join(landing, f"d{i + 1}.parquet"))
    stream.start_delivery_stream(spark, landing, log, targets, out_dir, ckpt,
                                 max_files_per_trigger=1).awaitTermination()
    outcomes = rows_of(stream.read_stream_outcomes(spark, out_dir))
    assert outcomes == rows_of(jobs.extract_campaign(spark, sf001, out_dir=os.path.join(scratch, "batch")))
    assert len(first) <= len(outcomes)
    assert rows_of(stream.read_stream_spectra(spark, out_dir)) == rows_of(jobs.extract_spectra(spark, sf001))
    assert rows_of(stream.read_stream_summary(spark, out_dir)) == rows_of(jobs.nightly_run_summary(spark, sf001))
