"""Column expressions and supporting numeric kernels."""
