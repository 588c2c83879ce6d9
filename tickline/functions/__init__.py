"""Column expressions and naming conventions. Nothing in this package performs I/O or triggers a shuffle."""
