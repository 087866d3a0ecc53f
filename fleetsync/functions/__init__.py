"""Column functions: JSON truthiness and aliases, number and day parsing, windows."""
