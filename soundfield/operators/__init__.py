"""DataFrame-to-DataFrame steps. Each works on batch and streaming frames alike
unless its docstring says it needs a bounded input."""
