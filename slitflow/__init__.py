"""slitflow: batch and streaming reduction of slitless-spectroscopy campaigns on Spark.

Raw FITS deliveries, an observers' logbook, a target catalog and reference
spectra go in; per-image outcomes, 64-bin spectra, fits and run reports come
out. Every step is a DataFrame transformation, so Spark partitions and
schedules the work and recovers from lost executors.
"""

DEFAULT_ROOT = "hdfs://store.invalid:8020/campaigns/ctx2017"

__all__ = ["DEFAULT_ROOT"]
