"""Structured Streaming versions of the incremental jobs: the activity rollup and
the deduplicated payment history kept current as rows arrive."""
