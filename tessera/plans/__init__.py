"""Marking plans: which columns address rows, which carry the mark, and how densely."""
