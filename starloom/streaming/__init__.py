"""Structured Streaming jobs that keep warehouse tables up to date.

Results must be unaffected by late or duplicate messages, which rules out watermarks. Job state is
therefore kept in bucketed warehouse tables instead of the executors' state store. Each micro-batch
commits its rows and processed ids in a single version, so replaying a batch after a restart is
idempotent.
"""
