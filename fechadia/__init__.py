"""Daily sales reporting on Spark: from raw sales files and a customer register to a data lake."""

__version__ = "0.1.0"
