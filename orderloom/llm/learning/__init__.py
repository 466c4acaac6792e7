"""Small NumPy models, fitted on bounded samples and applied inside Spark tasks."""
