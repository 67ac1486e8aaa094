"""Structured Streaming jobs: continuous cleaning of claims, daily costs,
the spike report and the roster kept current, and file-tracking loads.

Every job writes through ``foreachBatch`` into folders keyed by the
micro-batch id, so a batch replayed after a restart overwrites its own
output instead of adding to it; progress and operator state live in the
checkpoint folder.
"""
