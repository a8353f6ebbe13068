"""eventgate: data-quality routing, metrics, lake summaries, audits and grounded findings
for e-commerce clickstream events, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
