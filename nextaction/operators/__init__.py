"""DataFrame -> DataFrame jobs built from built-in Spark expressions."""
