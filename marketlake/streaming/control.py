"""Running an ``availableNow`` query to its end, or stopping it early."""

from __future__ import annotations


def run_until(query, stop_after_batches: int | None = None):
    """Wait for the query to finish; with ``stop_after_batches``, stop it after that many
    completed batches (as an operator would interrupt a run)."""
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            query.awaitTermination(0.2)
        query.stop()
    return query
