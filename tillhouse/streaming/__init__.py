"""Structured Streaming jobs.

Each ``*_writer`` takes a stream and returns a ``DataStreamWriter``; the caller sets the trigger and checkpoint.
Orders can arrive months late and must not be dropped, so no job uses a watermark. Jobs that deduplicate do so
against their own tables instead of keeping every row key in the state store indefinitely, and all jobs are
idempotent when a micro-batch is replayed. Jobs that overwrite a table first delete the obsolete generations
they wrote, which gives readers one micro-batch to finish reading the previous generation.
"""
