"""Growth analytics for a fleet-card business, as Spark DataFrame jobs.

``functions`` holds Column expressions, ``operators`` reusable table
operations, ``plans`` the reports and batch jobs, ``streaming`` the
continuously maintained tables and ``sources`` the scans and sinks.
``python -m fleetgrowth`` lists and runs the reports from the command line.
"""

__version__ = "0.1.0"
