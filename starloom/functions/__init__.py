"""Column expressions that clean raw text. All of them support Spark code generation."""
