"""Learned models over match documents, built with Spark ML (JVM-side estimators)."""
