"""Structured Streaming jobs: incremental posting programs over gradebook changes, and the
intake, monitoring and ledger settlement of registrar replies as they arrive."""
