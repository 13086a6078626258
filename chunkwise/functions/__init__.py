"""Column expressions: text cutting, hashing, vector math, prompts and model calls."""
