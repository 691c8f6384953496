"""Structured Streaming jobs that incrementally update workloads, selections and evaluation metrics.

Late data is never dropped, so state cannot be bounded by a watermark. Any state that grows with
the input is therefore kept in tables on shared storage rather than on the executors.
"""
