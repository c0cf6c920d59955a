"""Column expressions and array kernels that do not trigger a shuffle."""
