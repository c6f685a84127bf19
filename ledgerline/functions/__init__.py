"""Column expressions shared by the operators: strict JSON decoding, the
repeatable draw, and session-independent time arithmetic."""
