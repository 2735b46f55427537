"""Column expressions shared by the loader and the reports; all JVM-side built-ins."""
