"""Structured Streaming jobs: checkpointed reads, tables updated per micro-batch.

Every job reads a landing folder with the file source (whose offset log fixes
the files of each micro-batch, so a replayed batch sees the same rows) and
folds each micro-batch into a stored table in ``foreachBatch``.  Folding the
same rows in again changes nothing, so a replayed batch does no harm, and a
restart from the checkpoint resumes without loss or duplication.
"""
