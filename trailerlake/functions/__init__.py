"""Column expressions for telematics device codes and payloads. All run natively in the JVM."""
