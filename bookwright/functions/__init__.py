"""Column-level helpers: lenient text casts and calendar period arithmetic."""
