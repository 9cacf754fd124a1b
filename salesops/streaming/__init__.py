"""The change rules applied to requests arriving as files, with Structured Streaming.

Each job reads a folder of arriving Parquet files with the declared schema,
drops repeated requests with a de-duplicating state keyed by the request id,
and writes to a file sink whose commit log and checkpoint make a restart
neither lose nor repeat rows.
"""
