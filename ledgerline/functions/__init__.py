"""Column expressions shared by every job (all JVM-side built-ins)."""
