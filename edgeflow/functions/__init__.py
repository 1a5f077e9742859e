"""Column expressions shared by the operators: id parsing and tokenization."""
from edgeflow.functions.tokens import split_tokens

__all__ = ["split_tokens"]
