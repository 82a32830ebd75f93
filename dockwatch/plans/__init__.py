"""Named jobs: each reads a table folder and returns or writes one result."""
