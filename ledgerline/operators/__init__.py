"""Generic DataFrame operators: ordering, numbering, first-wins inserts,
size-checked lookups and integrity checks."""
