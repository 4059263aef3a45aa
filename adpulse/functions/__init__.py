"""Column-expression builders used by the operators."""
