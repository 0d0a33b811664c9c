"""Column expressions shared by every operator (all built-in, JVM-side)."""

