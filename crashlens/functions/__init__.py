"""Column builders shared by the operators (validity, ordered samples, text)."""
