"""moodlake: analytics over posts from online communities, built on Spark.

The package cleans post text, removes duplicates by id and by content across
runs, attaches emotion scores from a pluggable model, files events into a
partitioned JSONL lake, a keyed post table or a message topic, and answers
dashboard and pipeline-health questions.  Every operator is a plain DataFrame
(or Structured Streaming) function; nothing is collected to the driver.

Layout:

* ``functions``  column expressions (text cleaning, hashing, JSON typing, time).
* ``sources``    readers and writers: tables, the event lake, the post table, topics.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      end-to-end batch jobs (ingest, backfill).
* ``streaming``  Structured Streaming versions of the jobs.
* ``jobs``       table-level entry points taking ``(spark, tables_dir)``.
"""

from moodlake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
