"""Structured Streaming jobs that process incoming files.

Each job processes the available files and returns its stored result, or keeps running if a trigger
interval is given. When restarted on the same store, it resumes from its checkpoint. Late data is
never dropped. Other input tables, such as accounts, are static snapshots from stream startup.
"""
