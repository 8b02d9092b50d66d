"""Paperloom turns scanned files and news pages into text blocks, entities, sentiment and a graph, on Spark."""

__version__ = "0.2.0"
