"""Column expressions: score parsing, text normalisation, prompts and stemming."""
