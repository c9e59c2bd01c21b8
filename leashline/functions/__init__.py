"""Calendar, numeric and text column expressions. All run natively in the JVM, without Python UDFs."""
