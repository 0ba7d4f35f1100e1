"""Column expressions shared by the models. All use Spark's built-in functions and run in the JVM."""
