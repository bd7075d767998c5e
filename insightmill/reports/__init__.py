"""Read-only analyses of definitions, exports, lookups and runs."""
