"""Column expressions that run in the JVM and return null for malformed input instead of failing the job."""
