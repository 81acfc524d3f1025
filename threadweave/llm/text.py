"""Text conventions shared by the jobs of this package."""

#: For translate(): lower-cases A-Z and leaves all other letters alone.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
