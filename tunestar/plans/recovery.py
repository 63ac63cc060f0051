"""Restartable and incremental runs of the load-and-build job.

- ``resume_etl_after_stop``: a run is stopped between two table writes, and
  again in the middle of a write; each restart skips the writes recorded as
  complete and redoes the interrupted one, whose load is replaced whole.
- ``incremental_log_load``: log files arrive in batches; a record of loaded
  files keeps a file from being loaded twice, and each batch appends only the
  fact, user and time rows its own records yield.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.functions.timeparts import file_date
from tunestar.plans.etl import QUARANTINE_EVENTS, Sources, StarJob, new_job
from tunestar.plans.star_jobs import decoded_sources
from tunestar.session import fresh_folder
from tunestar.sources import tables


class StopRequested(RuntimeError):
    """Raised by a hook to stop a run between two writes."""


def run_star_job(job: StarJob, spark: SparkSession, data_dir: str) -> None:
    """reset, stage log then catalogue, build the five star tables."""
    job.reset()
    job.stage(decoded_sources(spark, data_dir))
    job.build()


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job after the songplay write and during the artists write; restart to the end."""
    return run_with_stops(spark, data_dir).counts()


def run_with_stops(spark: SparkSession, data_dir: str) -> StarJob:
    """The job stopped twice and restarted; returns the finished job."""
    root = fresh_folder(spark, "resume")

    def stop_after_songplay(phase: str, step: str) -> None:
        if phase == "after" and step == "songplay:build":
            raise StopRequested(step)

    def fail_during_artists(step: str):
        # Rows of one artist id fail inside the write's tasks: the write job
        # aborts after other tasks have already written their files.
        return (F.col("artist_id") >= F.lit("AR8")) if step == "artists:build" else None

    for hook, fault in ((stop_after_songplay, None), (None, fail_during_artists), (None, None)):
        job = new_job(spark, root, run_id="run1", hook=hook, fault=fault)
        try:
            run_star_job(job, spark, data_dir)
        except StopRequested:
            continue
        except Exception as err:  # a failed Spark job: the write was interrupted
            if "stopped during" not in str(err):
                raise
            continue
    return new_job(spark, root)


LOADED_FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("loaded_rows", T.LongType()),
])


def load_log_batch(job: StarJob, offered: DataFrame, batch: int) -> None:
    """Stage the not-yet-loaded files of ``offered`` and append their star rows."""
    wh = job.wh
    loaded = wh.read("loaded_files", LOADED_FILES).select("source_file")
    new = offered.join(loaded, "source_file", "left_anti")
    step = f"log-batch{batch}"
    job.stage(Sources(listen_log=new), step_suffix=f"-batch{batch}")
    # The files of this batch with their accepted rows, from the staged load
    # and its quarantine (the staging table itself has no file column).
    staged_files = new.groupBy("source_file").agg(F.lit(batch).alias("batch"))
    rejected = wh.read_step("staging_events_rejects", QUARANTINE_EVENTS, job.step_key(f"log-batch{batch}"))
    rejects = rejected.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rejected"))
    offered_rows = new.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = staged_files.join(offered_rows, "source_file").join(rejects, "source_file", "left").select(
        "source_file", "batch", (F.col("_rows") - F.coalesce("_rejected", F.lit(0))).alias("loaded_rows")
    )
    job._write(per_file, "loaded_files", step)
    events = wh.read_step("staging_events", schemas.STAGING_EVENTS, job.step_key(step))
    job.build(step=f"batch{batch}", events=events, catalogue=job.table("staging_songs"),
              parts=("songplay", "users", "time"), time_from_whole_fact=False)


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log in two batches split by file date; a replay of all files adds nothing."""
    return run_incremental(spark, data_dir).wh.read("loaded_files", LOADED_FILES)


def run_incremental(spark: SparkSession, data_dir: str) -> StarJob:
    """The incremental job (catalogue once, two log batches, one replay); returns the job."""
    root = fresh_folder(spark, "incremental")
    job = new_job(spark, root, run_id="inc")
    job.reset()
    job.stage(decoded_sources(spark, data_dir, log=False))
    catalogue = job.table("staging_songs")
    job.build(step="catalogue", events=spark.createDataFrame([], schemas.STAGING_EVENTS),
              catalogue=catalogue, parts=("songs", "artists"))
    log = tables.listen_log(spark, data_dir)
    early = file_date("source_file") < F.lit("2021-01-01").cast("date")
    load_log_batch(job, log.where(early), 1)
    load_log_batch(job, log.where(~early), 2)
    # Every file offered again: all are recorded as loaded, so nothing is staged.
    load_log_batch(job, log, 3)
    return job
