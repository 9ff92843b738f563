"""Import, reconcile and analyse a seller's marketplace listings on Apache Spark."""

__version__ = "0.1.0"
