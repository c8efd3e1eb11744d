"""Structured Streaming over arriving feed pages.

Fetched pages land as Parquet files in a folder; the streams read that
folder, keep per feed URL only its newest successful fetch, and maintain the
bronze and silver layers and the running reports. Every query checkpoints
its offsets and state, so a stopped or failed query resumes where it left
off and the final state equals the batch result over the same pages.
"""
