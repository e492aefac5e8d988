"""Operators that turn a text corpus into training data. See README.md in this directory."""
