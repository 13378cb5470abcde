"""DataFrame operators: one function per report or transformation."""
