"""Native column expressions: row-level transformations that need no shuffle or Python worker."""
