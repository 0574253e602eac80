"""Streaming jobs that update their results incrementally as files arrive.

Late rows are never dropped, so no job uses a watermark. State is stored on disk, and results do
not depend on batch boundaries, arrival order, duplicates or restarts.
"""
