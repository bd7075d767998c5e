"""Generic DataFrame operators, independent of insight logic and table storage."""
