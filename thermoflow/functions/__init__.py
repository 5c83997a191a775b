"""Column functions: codecs, unit conversion and text rendering, all JVM-side expressions."""
