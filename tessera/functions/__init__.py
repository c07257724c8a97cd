"""Column expressions shared by the operators (hashing, text, numbers)."""
