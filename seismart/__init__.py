"""A warehouse of sensor-recording metadata on Spark, published as an RDF data cube."""

__version__ = "0.1.0"
