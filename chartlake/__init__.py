"""Load, validate, model and analyse FHIR health records with Apache Spark."""

__version__ = "0.1.0"
