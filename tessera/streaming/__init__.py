"""Structured Streaming versions of the analyses.

Every stream reads a folder of Parquet files (new files are new data) and keeps its
progress in a checkpoint folder, so a stopped query resumes after the last committed
micro-batch. Outputs are written per micro-batch under ``batch=<id>`` with ``overwrite``:
Spark replays an interrupted batch with the same id and the same input, so a replay
rewrites the same folder and nothing is counted twice or lost. Result readers combine the
per-batch outputs into the current answer.
"""
