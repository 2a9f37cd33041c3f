"""Structured Streaming jobs: staging, rule topics and monthly support measures.

Each job reads a raw table as a stream with its declared schema, keeps progress and
state in a checkpoint folder, and publishes results that survive restarts without
losing or repeating rows.
"""
