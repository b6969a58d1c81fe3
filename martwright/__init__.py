"""Build, publish and monitor card and payment data marts with PySpark."""

__version__ = "0.1.0"
