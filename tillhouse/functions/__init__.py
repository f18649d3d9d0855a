"""Column expressions shared by all layers. Everything here runs inside the JVM."""
