"""Reusable operators built from DataFrame primitives."""
