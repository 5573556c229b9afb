"""Column expressions shared by the operators: text keys, hashes, JSON payloads."""
