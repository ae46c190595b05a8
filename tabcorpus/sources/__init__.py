"""Readers for the engine's input tables and for files written by it."""
