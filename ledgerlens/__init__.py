"""Fraud and risk analytics jobs on Apache Spark: sources, column functions, operators, jobs and streaming monitors."""
