"""Clean, profile, model and analyse screening questionnaires on Apache Spark."""

__version__ = "0.1.0"
