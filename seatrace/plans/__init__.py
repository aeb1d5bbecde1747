"""Named jobs: each reads a tables folder and returns a lazy result DataFrame."""
