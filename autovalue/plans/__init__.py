"""Jobs composed from the operators, and one function per named query."""
