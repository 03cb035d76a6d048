"""Structured Streaming versions of the analyses.

Each job reads a folder where post files land, keeps its progress and state
in a checkpoint folder, and writes results exactly once: either through a
file sink (append) or through per-epoch writes that a replayed epoch
overwrites.  A job runs until the files present have been processed
(``availableNow``); running it again continues from the checkpoint.
"""
