"""Truck-fleet telemetry on Spark: position feeds, daily counters and the analytics built on them."""

__version__ = "0.1.0"
