"""Column expressions: arithmetic, text formatting, CSV fields and probability distributions."""
