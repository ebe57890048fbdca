"""Column builders: JVM-side expressions used by the operators, never Python UDFs."""
