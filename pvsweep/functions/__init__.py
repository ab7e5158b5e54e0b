"""Column-expression builders: time arithmetic, strftime parsing, rounding, solar physics, geometry."""
