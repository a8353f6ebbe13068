"""Structured Streaming jobs: the quality job per micro-batch, running PV/UV, the lake append."""
