"""Distributed operators that Spark lacks or would run in a single task per group."""
