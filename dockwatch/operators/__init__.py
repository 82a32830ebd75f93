"""DataFrame-to-DataFrame operators of station snapshots, for batch and stream."""
