"""Domain-agnostic distributed operators."""
