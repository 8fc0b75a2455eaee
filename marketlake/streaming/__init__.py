"""Structured Streaming jobs over landed order and review files.

Each job keeps its progress in a checkpoint folder (which files and offsets
were processed, and any keyed state), so a stopped run resumes where it left
off without losing or repeating rows. Runs use ``availableNow`` triggers:
process everything landed so far, in bounded batches, then stop.
"""
