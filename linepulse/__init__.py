"""Customer-experience analytics for mobile operators, built on PySpark."""
