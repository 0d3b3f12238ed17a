"""Streaming jobs that update tables incrementally as files arrive.

Each run processes the files not yet recorded in its checkpoint, then stops and returns the current snapshot
of the table. Rerunning a job with the same ``out_dir`` resumes from the checkpoint.

Follow-up reports can arrive years late and must not be dropped, so no watermarks are used. State therefore
grows without bound and is kept in warehouse tables (:mod:`casemill.sources.logs`) or in RocksDB, never in
executor memory.
"""
