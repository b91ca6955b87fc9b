"""Structured Streaming jobs that incrementally update cohorts, features, labels and scores.

Payments and revised scores are accepted however late they arrive, so no watermark could ever expire
state. The jobs therefore keep their state in persisted tables rather than on the executors, and each
micro-batch adds only its new rows to the affected partitions. Every step is idempotent, so results
do not depend on arrival order, batch boundaries or restarts.
"""
