"""Structured Streaming jobs that incrementally update warehouse tables.

No job uses a watermark, because late rows must never be dropped. The state needed to handle them
is stored in partitioned tables rather than on the executors. Each job returns a configured
`DataStreamWriter`: set a trigger and start it, or pass it to `run_available_now`.
"""
