"""Column expressions: payload decoding and encoding, text, Python function wrappers."""
