"""Column expressions used inside the jobs; all run inside the JVM."""
