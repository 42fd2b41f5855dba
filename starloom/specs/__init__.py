"""Schema specifications: tables, column types, keys and constraints."""
